"""DuckDB SQL queries for the output of the load jobs."""

from musterbook.plans.csv_checks_sql import FIRST_SKILLS, LOADED_GENDER, LOADED_VOTES
from musterbook.plans.inputs_sql import first_row_per_key, union_all
from musterbook.plans.rule_checks_sql import (
    POLL_SPECS,
    ROSTER_RULE_VIOLATIONS,
    ROSTER_SPECS,
    RawTableSpec,
    rule_violations_sql,
)

POLL_DATABASE_REBUILD = f"""
SELECT char_id, game, v.ranking, v.votes, g.is_male, g.is_female
FROM {LOADED_VOTES} v LEFT JOIN {LOADED_GENDER} g USING (char_id, game)
"""

PERSONAL_SKILL_LOAD = f"""
SELECT char_id, personal_skill, description
FROM {FIRST_SKILLS} SEMI JOIN character_roster USING (char_id)
"""


def _load_outcomes(spec: RawTableSpec) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in spec.faults().items()
    )
    loaded_roster_cases = cases.replace("FROM character_roster", "FROM loaded_roster")
    return f"""
    SELECT *, coalesce(fault, IF(row_id = min(row_id) OVER rivals, 'loaded', 'key')) AS outcome
    FROM (SELECT *, CASE {loaded_roster_cases} END AS fault FROM {spec.rows})
    WINDOW rivals AS (PARTITION BY fault, {spec.key_columns})"""


ROSTER_TABLE_LOAD = f"""
SELECT * EXCLUDE (table_name, row_id, fault, outcome), row_id
FROM ({_load_outcomes(ROSTER_SPECS[0])}) WHERE outcome = 'loaded'
"""

ROSTER_DATABASE_REBUILD = f"""
WITH loaded_roster AS (FROM ({_load_outcomes(ROSTER_SPECS[0])}) WHERE outcome = 'loaded')
{union_all(f"SELECT table_name, row_id, outcome FROM ({_load_outcomes(spec)})" for spec in ROSTER_SPECS)}
"""

FULL_DATABASE_REBUILD = f"""
WITH loaded AS (FROM ({ROSTER_DATABASE_REBUILD}) WHERE outcome = 'loaded'),
poll AS ({POLL_DATABASE_REBUILD})
SELECT unnest(['class_catalog', 'class_stats']) AS table_name, count(*) AS loaded_rows
FROM class_catalog
UNION ALL SELECT 'weapon_types', count(*) FROM weapon_types
UNION ALL
SELECT name, (SELECT count(*) FROM loaded WHERE table_name = name)
FROM unnest(['character_roster', 'reclasses', 'class_promotions', 'class_weapons']) lists(name)
UNION ALL
SELECT unnest(['adult_growths', 'child_growths']),
       unnest([count(*) FILTER (NOT child_file), count(*) FILTER (child_file)])
FROM character_growths JOIN loaded USING (row_id) WHERE table_name = 'character_growths'
UNION ALL
SELECT unnest(['adult_starts', 'child_starts']),
       unnest([count(*) FILTER (NOT child_file), count(*) FILTER (child_file)])
FROM character_starts JOIN loaded USING (row_id) WHERE table_name = 'character_starts'
UNION ALL
SELECT 'skills', count(*)
FROM ({PERSONAL_SKILL_LOAD}) SEMI JOIN ({ROSTER_TABLE_LOAD}) USING (char_id)
UNION ALL SELECT unnest(['votes', 'gender']), unnest([count(*), count(is_male)]) FROM poll
"""

ROSTER_LOAD_UNTIL_ERROR = f"""
WITH steps(table_name, load_order) AS (VALUES
    ('character_roster', 1), ('reclasses', 2), ('class_promotions', 3), ('class_weapons', 4),
    ('character_growths', 5), ('character_starts', 6)),
raw_rows AS ({union_all(f"SELECT table_name, row_id FROM {spec.rows}" for spec in ROSTER_SPECS)}),
faults AS (
    SELECT table_name, min(row_id) AS first_bad_row_id FROM ({ROSTER_RULE_VIOLATIONS}) GROUP BY ALL),
counted AS (
    SELECT table_name, load_order, count(row_id) AS row_count, first_bad_row_id,
           count(row_id) FILTER (first_bad_row_id IS NULL OR row_id < first_bad_row_id)
               AS rows_before
    FROM steps LEFT JOIN faults USING (table_name) LEFT JOIN raw_rows USING (table_name)
    GROUP BY ALL),
stop AS (SELECT min(load_order) FROM counted WHERE first_bad_row_id IS NOT NULL)
SELECT *, CASE WHEN load_order > (FROM stop) THEN 'not_reached'
               WHEN load_order = (FROM stop) THEN 'stopped' ELSE 'complete' END AS status,
       IF(load_order > (FROM stop), 0, rows_before) AS rows_loaded
FROM counted
"""

POLL_PUBLISH_GATE = f"""
WITH broken AS (
    {rule_violations_sql(POLL_SPECS)}
    UNION ALL
    SELECT 'poll_gender', row_id, 'reference'
    FROM poll_gender ANTI JOIN poll_votes USING (char_id, game)
    WHERE char_id IS NOT NULL AND game IS NOT NULL),
rules AS (
    SELECT 'poll_votes' AS table_name, unnest(['required', 'length', 'key']) AS rule_name
    UNION ALL SELECT 'poll_gender', unnest(['required', 'length', 'key', 'reference']))
SELECT table_name, rule_name, count(row_id) AS violating_rows,
       NOT EXISTS (FROM broken) AS published
FROM rules LEFT JOIN broken USING (table_name, rule_name) GROUP BY table_name, rule_name
"""


def _valid_deduplicated_rows(spec: RawTableSpec) -> str:
    return first_row_per_key(
        spec.table, "char_id, game", f"NOT ({' OR '.join(spec.faults().values())})"
    )


POLL_RELATIONAL_DELIVERY = f"""
SELECT game, count(*) AS vote_rows, count(is_male) AS gender_rows,
       sum(votes)::BIGINT AS total_votes, max(char_id) AS last_char_id
FROM {_valid_deduplicated_rows(POLL_SPECS[0])} LEFT JOIN {_valid_deduplicated_rows(POLL_SPECS[1])} USING (char_id, game)
GROUP BY game
"""
