"""DuckDB SQL for the cohort rankings and pairings."""

from musterbook.plans.csv_checks_sql import LOADED_GENDER, LOADED_VOTES
from musterbook.plans.inputs_sql import (
    GENDER_ENTRIES,
    SINGLE_GENDER,
    VOTE_ENTRIES,
    first_row_per_key,
)


def _rank_cohorts(votes: str, gender: str, partition_by: str = "cohort") -> str:
    return f"""(
    SELECT char_id, game, cohort,
           row_number() OVER (PARTITION BY {partition_by} ORDER BY ranking, char_id, game) AS cohort_rank,
           ranking AS overall_ranking, votes
    FROM {votes}
    JOIN (SELECT char_id, game, {SINGLE_GENDER} AS cohort FROM {gender}) USING (char_id, game)
    WHERE ranking IS NOT NULL AND cohort IS NOT NULL)"""


def _pair_cohorts(votes: str, gender: str) -> str:
    return f"""
    WITH numbered AS {_rank_cohorts(votes, gender)}
    SELECT m.cohort_rank AS male_rank, m.char_id AS male_char, m.game AS male_game,
           f.cohort_rank AS female_rank, f.char_id AS female_char, f.game AS female_game
    FROM numbered m LEFT JOIN numbered f ON f.cohort = 'female' AND f.cohort_rank = m.cohort_rank
    WHERE m.cohort = 'male' ORDER BY male_rank"""


COHORT_RANKING = f"FROM {_rank_cohorts(VOTE_ENTRIES, GENDER_ENTRIES)}"

POLL_PAIRING = _pair_cohorts(VOTE_ENTRIES, GENDER_ENTRIES)

PAIRING_WITHIN_GAME = f"""
WITH numbered AS {_rank_cohorts(VOTE_ENTRIES, GENDER_ENTRIES, "game, cohort")}
SELECT m.game, m.cohort_rank AS pair_no, m.char_id AS male_char, f.char_id AS female_char,
       m.votes::BIGINT + f.votes AS pair_votes
FROM numbered m
LEFT JOIN numbered f ON f.cohort = 'female' AND f.game = m.game AND f.cohort_rank = m.cohort_rank
WHERE m.cohort = 'male'
"""

_CORRECTED_PAIRING = _pair_cohorts(
    first_row_per_key("poll_votes", "char_id, game", order="row_id DESC"),
    first_row_per_key("poll_gender", "char_id, game", order="row_id DESC"),
)

PAIRING_CHANGES = f"""
SELECT male_char AS char_id, male_game AS game,
       CASE WHEN o.male_rank IS NULL THEN 'added' WHEN n.male_rank IS NULL THEN 'removed'
            WHEN o.female_char IS DISTINCT FROM n.female_char
              OR o.female_game IS DISTINCT FROM n.female_game THEN 'new_partner' END AS change_kind,
       o.male_rank AS old_rank, o.female_char AS old_partner_char,
       o.female_game AS old_partner_game,
       n.male_rank AS new_rank, n.female_char AS new_partner_char, n.female_game AS new_partner_game
FROM ({POLL_PAIRING}) o FULL JOIN ({_CORRECTED_PAIRING}) n USING (male_char, male_game)
WHERE change_kind IS NOT NULL
"""

POLL_PAIRING_EXPORT = f"""
SELECT male_rank AS ranking, male_char, male_game,
       coalesce(female_char, 'NULL') AS female_char, coalesce(female_game, 'NULL') AS female_game
FROM ({POLL_PAIRING})
"""

POLL_FILES_TO_PAIRING = (
    f"SELECT * EXCLUDE female_rank FROM ({_pair_cohorts(LOADED_VOTES, LOADED_GENDER)})"
)
