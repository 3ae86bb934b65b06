"""DuckDB SQL for the growth projections."""

from musterbook.plans.inputs_sql import (
    ADULT_GROWTHS,
    CHARACTERS,
    FIRST_GROWTHS,
    RECLASS_LINKS,
    PROMOTION_PATHS,
    STAT_NAMES,
    first_row_per_key,
    union_all,
)
from musterbook.plans.levelups_sql import with_probability

_ADULT_STARTS = "(FROM character_starts WHERE NOT child_file)"
_CHILD_INPUTS = [
    first_row_per_key("character_starts", "char_id", "child_file"),
    first_row_per_key("character_growths", "char_id", "child_file"),
]


def _project_stat(
    stat: str, starts: str = _ADULT_STARTS, growths: str = ADULT_GROWTHS
) -> str:
    """Build SQL that projects ``stat`` for every combination of start row and promotion path."""
    cap_modifier = f"g.mod_{stat}" if stat != "hp" and growths == ADULT_GROWTHS else "0"
    return f"""
    SELECT '{stat}' AS stat, s.row_id AS start_id, s.char_id, class1, class2,
           s.base_{stat} AS start_value, s.base_level AS start_level,
           19 - s.base_level::BIGINT AS steps1,
           c1.max_{stat}::BIGINT + {cap_modifier} AS cap1,
           c1.base_{stat}::BIGINT - c0.base_{stat} + s.base_{stat} AS base1,
           c1.growth_{stat}::BIGINT + g.growth_{stat} AS rate1,
           (base1 + rate1 * steps1 * 0.01)::DECIMAL(18, 4) AS avg1,
           19::BIGINT AS steps2,
           c2.max_{stat}::BIGINT + {cap_modifier} AS cap2,
           c2.base_{stat}::BIGINT - c0.base_{stat} + s.base_{stat} AS base2,
           c2.growth_{stat}::BIGINT + g.growth_{stat} AS rate2,
           (avg1 + base2 + rate2 * steps2 * 0.01)::DECIMAL(18, 4) AS avg2
    FROM (SELECT *, unnest((SELECT list(p) FROM {PROMOTION_PATHS} p), recursive := true) FROM {starts}) s
    JOIN {growths} g ON g.char_id = s.char_id
    JOIN class_catalog c0 ON c0.class_name = s.class_name
    JOIN class_catalog c1 ON c1.class_name = class1
    JOIN class_catalog c2 ON c2.class_name = class2"""


def _filter_reachable_paths(projection_sql: str) -> str:
    return f"""(FROM ({projection_sql}) p
        SEMI JOIN {RECLASS_LINKS} l ON l.char_id = p.char_id AND l.base_class = p.class1)"""


_ALL_STAT_PROJECTIONS = union_all(map(_project_stat, STAT_NAMES))
_BEST_PATH_ORDER = "avg2 DESC NULLS LAST, cap2 NULLS LAST, class1, class2"

# Projections of all stats for adults and children, limited to each character's reachable paths.
REACHABLE_PATH_PROJECTIONS = _filter_reachable_paths(
    union_all(
        [
            _ALL_STAT_PROJECTIONS,
            *(_project_stat(stat, *_CHILD_INPUTS) for stat in STAT_NAMES),
        ]
    )
)

GROWTH_PROJECTION = f"""
SELECT * EXCLUDE stat,
       (row_number() OVER (PARTITION BY start_id ORDER BY {_BEST_PATH_ORDER}))::INT AS place
FROM ({_project_stat("lck")})
"""

CHARACTER_GROWTH_SHEET = f"""
SELECT * EXCLUDE char_id,
       (row_number() OVER (PARTITION BY stat ORDER BY {_BEST_PATH_ORDER}, start_id))::INT AS place
FROM ({_ALL_STAT_PROJECTIONS}) WHERE char_id = 'Orsivane'
"""

BEST_REACHABLE_PATH = f"""
SELECT start_id, char_id, stat, class1, class2, avg2, cap2 FROM {_filter_reachable_paths(_ALL_STAT_PROJECTIONS)}
WHERE avg2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start_id, stat ORDER BY {_BEST_PATH_ORDER}) = 1
"""

PROMOTED_CLASS_LEADERS = f"""
SELECT class2 AS promoted_class, stat,
       (row_number() OVER (PARTITION BY class2, stat ORDER BY max(avg2) DESC, char_id))::INT
           AS place,
       char_id, max(avg2) AS best_avg2
FROM {_filter_reachable_paths(_ALL_STAT_PROJECTIONS)} WHERE avg2 IS NOT NULL
GROUP BY class2, stat, char_id QUALIFY place <= 10
"""

CAP_OVERFLOW_BY_PATH = f"""
SELECT class1, class2, stat, count(*) AS starts, count(*) FILTER (avg1 > cap1) AS over_cap1,
       count(*) FILTER (avg2 > cap2) AS over_cap2, avg(avg2) AS mean_avg2
FROM ({_ALL_STAT_PROJECTIONS}) WHERE avg2 IS NOT NULL AND cap2 IS NOT NULL GROUP BY ALL
"""

CHILD_GROWTH_PROJECTION = f"""
SELECT char_id, class1, class2, avg1, cap1::INT AS cap1, avg2, cap2::INT AS cap2
FROM {_filter_reachable_paths(_project_stat("mag", *_CHILD_INPUTS))}
"""

CAP_REACH_PROBABILITY = f"""
WITH asked AS (
    SELECT start_id, char_id, class1, class2, cap2 - base2 AS target_gains,
           steps1 AS levels1, steps2 AS levels2, rate1, rate2
    FROM {_filter_reachable_paths(_project_stat("spd"))})
SELECT start_id, char_id, class1, class2, target_gains AS needed_gains, probability
FROM {with_probability("asked")}
"""


def _rejoin_gaps(stat: str) -> str:
    return f"""
    SELECT s.char_id, s.class_name, s.base_level AS from_level,
           lead(s.base_level) OVER career AS to_level, '{stat}' AS stat,
           lead(s.base_{stat}::BIGINT) OVER career - s.base_{stat} AS actual_gain,
           ((c.growth_{stat}::BIGINT + g.growth_{stat}) * (to_level::BIGINT - from_level)
               * 0.01)::DECIMAL(18, 4) AS expected_gain,
           (actual_gain - expected_gain)::DECIMAL(18, 4) AS gap
    FROM {first_row_per_key(_ADULT_STARTS, "char_id, class_name, base_level")} s
    JOIN {ADULT_GROWTHS} g USING (char_id) JOIN class_catalog c USING (class_name)
    WINDOW career AS (PARTITION BY s.char_id, s.class_name ORDER BY s.base_level)
    QUALIFY to_level IS NOT NULL"""


REJOIN_STAT_GAPS = union_all(map(_rejoin_gaps, STAT_NAMES))

GROWTH_PARETO_FRONT = f"""
WITH rated AS (
    FROM (SELECT char_id, class_name, growth_str, growth_spd, growth_def, growth_res
          FROM {CHARACTERS} JOIN {FIRST_GROWTHS} USING (char_id))
    WHERE COLUMNS(*) IS NOT NULL)
FROM rated r ANTI JOIN rated o ON o.class_name = r.class_name
    AND o.growth_str >= r.growth_str AND o.growth_spd >= r.growth_spd
    AND o.growth_def >= r.growth_def AND o.growth_res >= r.growth_res
    AND (o.growth_str > r.growth_str OR o.growth_spd > r.growth_spd
      OR o.growth_def > r.growth_def OR o.growth_res > r.growth_res)
"""
