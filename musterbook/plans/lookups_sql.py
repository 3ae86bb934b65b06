"""DuckDB SQL for the basic lookup queries."""

from musterbook.plans.inputs_sql import (
    ADULT_GROWTHS,
    CHARACTERS,
    GENDER_ENTRIES,
    RECLASS_LINKS,
    PROMOTION_PATHS,
    DISTINCT_REQUESTS,
    STAT_NAMES,
    VOTE_ENTRIES,
)

_DEFAULT_GAME = "'Banners of Ulmareth'"


def _sum_stats(prefix: str, stats: tuple[str, ...] = STAT_NAMES) -> str:
    return " + ".join(f"{prefix}_{stat}::BIGINT" for stat in stats)


ROSTER_LISTING = f"""
SELECT {_DEFAULT_GAME} AS "Game Title", english_name AS "Name (Short)",
       class_name AS "Starting Class", roster.*
FROM character_roster roster
"""

GAME_REPORTS = f"FROM poll_votes WHERE game = {_DEFAULT_GAME}"

ROUTE_EXCLUSIVES = """
SELECT row_id, char_id, class_name FROM character_roster WHERE route_a AND NOT route_b
"""

LATE_JOINERS = f"""
SELECT char_id, c.class_name, min(base_level) AS lowest_level
FROM {CHARACTERS} c JOIN character_starts USING (char_id) GROUP BY ALL HAVING lowest_level >= 19
"""

PROMOTION_OPTIONS = f"""
SELECT DISTINCT char_id, base_class, promoted_class
FROM {RECLASS_LINKS} JOIN class_promotions USING (base_class) WHERE promoted_class IS NOT NULL
"""

FLAGGED_ENTRIES = f"""
SELECT char_id, game, ranking, votes, is_male, is_female
FROM {VOTE_ENTRIES} JOIN {GENDER_ENTRIES} USING (char_id, game)
"""

ROSTER_POLL_RESULTS = f"""
SELECT c.char_id, class_name, ranking, votes
FROM {CHARACTERS} c LEFT JOIN {VOTE_ENTRIES} v ON v.char_id = c.char_id AND game = {_DEFAULT_GAME}
"""

PATH_CHECKLIST = f"""
SELECT o.*, l.char_id IS NOT NULL AS is_open
FROM (SELECT char_id, unnest((SELECT list(p) FROM {PROMOTION_PATHS} p), recursive := true)
      FROM {CHARACTERS}) o
LEFT JOIN {RECLASS_LINKS} l ON l.char_id = o.char_id AND l.base_class = o.class1
"""

MOVEMENT_BY_STAGE = f"""
SELECT row_id AS start_id, char_id, class1, class2, c0.base_mov AS start_movement,
       c1.base_mov AS movement1, c2.base_mov AS movement2
FROM character_starts s JOIN {RECLASS_LINKS} USING (char_id) JOIN {PROMOTION_PATHS} ON class1 = base_class
JOIN class_catalog c0 ON c0.class_name = s.class_name
JOIN class_catalog c1 ON c1.class_name = class1
JOIN class_catalog c2 ON c2.class_name = class2
"""

REQUESTED_CHARACTERS = f"""
SELECT char_id, class_name FROM {CHARACTERS} c
WHERE EXISTS (FROM levelup_requests r WHERE r.char_id = c.char_id)
"""

UNREQUESTED_CHARACTERS = f"""
SELECT char_id, class_name FROM {CHARACTERS} c
WHERE NOT EXISTS (FROM levelup_requests r WHERE r.char_id = c.char_id)
"""

CLASS_HOLDERS = """
SELECT base_class, count(DISTINCT char_id) AS characters
FROM reclasses WHERE base_class IS NOT NULL GROUP BY ALL
"""

GAMES_BY_FIELD_SIZE = f"""
SELECT game, count(*) AS entries FROM {VOTE_ENTRIES} GROUP BY ALL ORDER BY entries DESC, game
"""

PUBLISHED_RANKING = f"""
SELECT char_id, game, ranking, votes FROM {VOTE_ENTRIES}
WHERE ranking IS NOT NULL ORDER BY ranking, char_id, game
"""

FASTEST_GROWERS = f"""
SELECT char_id, {_sum_stats("growth")} AS total_growth,
       {_sum_stats("mod", STAT_NAMES[1:])} AS total_modifier
FROM {ADULT_GROWTHS} ORDER BY total_growth DESC NULLS LAST, total_modifier NULLS LAST, char_id
"""

ALL_POLL_ENTRIES = f"""
SELECT char_id, game FROM {VOTE_ENTRIES} UNION SELECT char_id, game FROM {GENDER_ENTRIES}
"""

START_TOTALS = f"""
SELECT row_id AS start_id, char_id, {_sum_stats("base")} AS stat_total,
       38 - base_level::BIGINT AS levelups_left, stat_total + 8 * levelups_left AS perfect_total
FROM character_starts
"""

_EXPECTED_STATS = ", ".join(
    f"""(s.base_{stat} + (c.growth_{stat}::BIGINT + g.growth_{stat})
        * IF(base_level > 19, 0, 19 - base_level::BIGINT) * 0.01)::DECIMAL(18, 4)
        AS expected_{stat}""" for stat in STAT_NAMES
)

STATS_BEFORE_PROMOTION = f"""
SELECT s.row_id AS start_id, char_id, {_EXPECTED_STATS}
FROM character_starts s JOIN {ADULT_GROWTHS} g USING (char_id)
JOIN class_catalog c USING (class_name) WHERE NOT s.child_file AND NOT is_promoted
"""

STREAK_ODDS = f"""
SELECT request_id, (rate1 / 100) ** levels1 AS every_time, (1 - rate1 / 100) ** levels1 AS never
FROM {DISTINCT_REQUESTS} WHERE levels1 >= 0 AND rate1 BETWEEN 0 AND 100
"""

REQUEST_TRIAGE = f"""
SELECT request_id,
       CASE WHEN list_count([target_gains, levels1, levels2, rate1, rate2]) < 5 THEN 'incomplete'
            WHEN least(levels1, levels2, rate1, rate2) < 0 OR greatest(rate1, rate2) > 100
                THEN 'out_of_range'
            WHEN target_gains <= 0 THEN 'certain'
            WHEN target_gains > levels1::BIGINT + levels2 THEN 'impossible'
            ELSE 'open' END AS outlook,
       (levels1 > 0) <> (levels2 > 0) AS single_stage
FROM {DISTINCT_REQUESTS}
"""
