"""DuckDB SQL for the poll vote reports."""

from musterbook.plans.inputs_sql import (
    CHARACTERS,
    GENDER_ENTRIES,
    SINGLE_GENDER,
    VOTE_ENTRIES,
)

POLL_RANK_AUDIT = f"""
SELECT *, CASE WHEN listed_place < best_place THEN listed_place - best_place
               WHEN listed_place > worst_place THEN listed_place - worst_place
               ELSE 0 END AS places_off
FROM (SELECT char_id, game, ranking, votes,
             row_number() OVER (ORDER BY ranking, char_id, game) AS listed_place,
             rank() OVER (ORDER BY votes DESC) AS best_place,
             count(*) OVER (ORDER BY votes DESC) AS worst_place
      FROM {VOTE_ENTRIES} WHERE ranking IS NOT NULL AND votes IS NOT NULL)
"""

GAME_VOTE_ROLLUP = f"""
WITH entries AS (
    SELECT game, coalesce({SINGLE_GENDER}, 'other') AS cohort, ranking, coalesce(votes, 0) AS votes
    FROM {VOTE_ENTRIES} LEFT JOIN {GENDER_ENTRIES} USING (char_id, game))
SELECT game, cohort, count(*) AS entries, sum(votes)::BIGINT AS total_votes,
       min(ranking) AS best_ranking,
       sum(votes) / nullif((SELECT sum(votes) FROM entries), 0) AS vote_share
FROM entries GROUP BY ROLLUP (game, cohort) HAVING count(*) > 0
"""

GAME_TOP_ENTRIES = f"""
SELECT game, {SINGLE_GENDER} AS cohort, char_id, (rank() OVER contest)::INT AS place, votes,
       max(votes::BIGINT) OVER contest - votes AS votes_behind
FROM {VOTE_ENTRIES} JOIN {GENDER_ENTRIES} USING (char_id, game)
WHERE votes IS NOT NULL AND is_male <> is_female
WINDOW contest AS (PARTITION BY game, is_male ORDER BY votes DESC)
QUALIFY place <= 3
"""

CHARACTER_VOTE_TOTALS = f"""
SELECT char_id, count(*) AS games, sum(votes)::BIGINT AS total_votes,
       first(game ORDER BY votes DESC, game) AS best_game,
       rank() OVER (ORDER BY sum(votes) DESC) AS place
FROM {VOTE_ENTRIES} WHERE votes IS NOT NULL GROUP BY char_id
"""

CLASS_POPULARITY = f"""
SELECT class_name, count(char_id) AS characters, count(score) AS voted_characters,
       coalesce(sum(score), 0)::BIGINT AS total_votes, median(score::DOUBLE) AS median_votes,
       first(char_id ORDER BY score DESC, char_id) FILTER (score IS NOT NULL) AS favorite
FROM class_catalog
LEFT JOIN {CHARACTERS} USING (class_name)
LEFT JOIN (SELECT char_id, sum(votes) AS score FROM {VOTE_ENTRIES} GROUP BY ALL) USING (char_id)
GROUP BY class_name
"""
