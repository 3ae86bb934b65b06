"""DuckDB SQL equivalents of the class and weapon reports."""

from musterbook.plans.inputs_sql import (
    CHARACTERS,
    RECLASS_LINKS,
    PROMOTION_PATHS,
    REACHABLE_CLASSES,
    WEAPON_USERS,
    first_row_per_key,
)

CLASS_ACCESS_LIST = (
    f"SELECT DISTINCT char_id, class_name FROM {REACHABLE_CLASSES} ORDER BY ALL"
)

WEAPON_COVERAGE = f"""
SELECT weapon_type, count(*) AS character_count FROM {WEAPON_USERS}
GROUP BY ALL ORDER BY character_count DESC, weapon_type
"""

ROUTE_WEAPON_COVERAGE = f"""
WITH players AS (
    SELECT char_id, unnest(['route_a', 'route_b', 'route_c']) AS route,
           unnest([route_a, route_b, route_c]) AS plays
    FROM {CHARACTERS}),
cells AS (SELECT weapon_type, unnest(['route_a', 'route_b', 'route_c']) AS route FROM weapon_types)
SELECT c.route, c.weapon_type, count(*) FILTER (u.direct) AS base_users,
       count(u.char_id) AS all_users, count(u.char_id) / nullif(count(p.char_id), 0) AS user_share
FROM cells c
LEFT JOIN players p ON p.route = c.route AND p.plays
LEFT JOIN {WEAPON_USERS} u ON u.char_id = p.char_id AND u.weapon_type = c.weapon_type
GROUP BY ALL
"""

BEST_WEAPON_RANKS = f"""
WITH options AS (
    SELECT *, list_position(['S', 'A', 'B', 'C', 'D', 'E'], max_rank) AS grade
    FROM (SELECT DISTINCT char_id, class_name FROM {REACHABLE_CLASSES})
    JOIN {first_row_per_key("class_weapons", "class_name, weapon_type")} USING (class_name))
SELECT char_id, weapon_type, count(*) AS classes,
       first(max_rank ORDER BY grade) FILTER (grade > 0) AS best_rank,
       first(class_name ORDER BY grade, class_name) FILTER (grade > 0) AS best_class
FROM options GROUP BY ALL
"""


def _sorted_distinct_values(column: str, table: str) -> str:
    return f"""coalesce((SELECT list_sort(list(DISTINCT {column})) FROM {table} t
        WHERE t.char_id = c.char_id AND t.{column} IS NOT NULL), [])"""


CHARACTER_PROFILES = f"""
SELECT char_id, english_name, class_name AS start_class,
       {_sorted_distinct_values("class_name", REACHABLE_CLASSES)} AS classes,
       {_sorted_distinct_values("weapon_type", WEAPON_USERS)} AS weapons,
       {_sorted_distinct_values("chapter", "character_starts")} AS chapters
FROM {CHARACTERS} c
"""

CLASS_FAMILIES = f"""
WITH RECURSIVE steps AS (FROM {PROMOTION_PATHS} UNION SELECT class2, class1 FROM {PROMOTION_PATHS}),
related(class_name, relative) AS (
    SELECT class_name, class_name FROM class_catalog
    UNION SELECT class_name, class2 FROM related JOIN steps ON class1 = relative),
families AS (
    SELECT class_name, min(relative) AS family, count(*) AS family_classes
    FROM related GROUP BY ALL)
SELECT char_id, family, family_classes, count(*) AS held_classes,
       count(*) OVER (PARTITION BY family) AS family_characters
FROM {RECLASS_LINKS} JOIN families ON class_name = base_class
GROUP BY char_id, family, family_classes
"""

FREQUENT_CLASS_SETS = f"""
WITH RECURSIVE population AS (SELECT count(DISTINCT char_id) AS n FROM {RECLASS_LINKS}),
held AS (
    SELECT *, count(*) OVER (PARTITION BY base_class) / (FROM population) AS share FROM {RECLASS_LINKS}),
grown(char_id, names, expected) AS (
    SELECT char_id, [base_class], share FROM held
    UNION ALL
    SELECT char_id, list_append(g.names, base_class), expected * share
    FROM grown g JOIN held USING (char_id) WHERE base_class > g.names[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY g.names, base_class)
        >= greatest((FROM population), 1000))
SELECT array_to_string(names, '|') AS class_set, len(names)::INT AS set_size,
       count(*) AS characters, count(*) / (FROM population) / min(expected) AS lift
FROM grown WHERE len(names) > 1 GROUP BY names
"""
