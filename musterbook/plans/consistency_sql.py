"""DuckDB SQL equivalents of the consistency reports."""

from musterbook.plans.inputs_sql import (
    CHARACTERS,
    GENDER_ENTRIES,
    REACHABLE_CLASSES,
    SINGLE_GENDER,
    union_all,
)

_ROUTES = ("route_a", "route_b", "route_c")


def _has_row(table: str, condition: str = "true") -> str:
    return f"EXISTS (FROM {table} t WHERE t.char_id = c.char_id AND {condition})"


_MISSING_ROUTES = ", ".join(
    f"IF(c.{route} AND NOT {_has_row('character_starts', f't.{route}')}, '{route}', NULL)"
    for route in _ROUTES
)

ROSTER_COMPLETENESS = f"""
FROM (SELECT char_id, {_has_row("reclasses")} AS has_reclasses,
             {_has_row("character_growths")} AS has_growths,
             {_has_row("character_starts")} AS has_start,
             IF(is_child, '', concat_ws(',', {_MISSING_ROUTES})) AS missing_routes
      FROM {CHARACTERS} c)
WHERE NOT (has_reclasses AND has_growths AND has_start AND missing_routes = '')
"""

IMPOSSIBLE_BIRTHDAYS = """
SELECT row_id, char_id, birthday_day, birthday_month,
       CASE WHEN birthday_day IS NULL OR birthday_month IS NULL THEN 'incomplete'
            WHEN birthday_month NOT BETWEEN 1 AND 12 THEN 'no_such_month'
            ELSE 'no_such_day' END AS problem
FROM character_roster
WHERE coalesce(birthday_day, birthday_month) IS NOT NULL
  AND try(make_date(2024, birthday_month, birthday_day)) IS NULL
"""

ROUTE_FLAG_MISMATCHES = union_all(
    f"""SELECT s.row_id AS start_id, '{route}' AS route, char_id, chapter
        FROM character_starts s JOIN {CHARACTERS} c USING (char_id)
        WHERE NOT child_file AND s.{route} AND NOT c.{route}""" for route in _ROUTES
)

GENDER_FLAG_CONFLICTS = f"""
SELECT char_id, game, c.is_male AS roster_male, c.is_female AS roster_female,
       p.is_male AS poll_male, p.is_female AS poll_female
FROM {GENDER_ENTRIES} p JOIN {CHARACTERS} c USING (char_id)
WHERE c.is_male <> p.is_male OR c.is_female <> p.is_female
"""

CLASS_GENDER_CONFLICTS = f"""
WITH ways AS (
    SELECT char_id, class_name, 1 AS way FROM {CHARACTERS}
    UNION ALL SELECT char_id, class_name, IF(direct, 2, 3) FROM {REACHABLE_CLASSES})
SELECT char_id, class_name, gender, ['start', 'reclass', 'promotion'][min(way)] AS via
FROM ways
JOIN (SELECT char_id, {SINGLE_GENDER} AS gender FROM {CHARACTERS}) USING (char_id)
JOIN class_catalog USING (class_name)
WHERE (gender = 'male' AND NOT can_be_male) OR (gender = 'female' AND NOT can_be_female)
GROUP BY char_id, class_name, gender
"""

POLL_UNMATCHED_KEYS = union_all(
    f"""WITH other AS (FROM {other_table} WHERE char_id IS NOT NULL AND game IS NOT NULL)
        SELECT '{table}' AS table_name, row_id, char_id, game,
               char_id IN (SELECT char_id FROM other) AS name_known,
               game IN (SELECT game FROM other) AS game_known
        FROM {table} ANTI JOIN other USING (char_id, game)
        WHERE char_id IS NOT NULL AND game IS NOT NULL"""
    for table, other_table in (
        ("poll_votes", "poll_gender"),
        ("poll_gender", "poll_votes"),
    )
)

_LOWERCASE_CHAR_ID = (
    "translate(char_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _fuzzy_match_patterns(relation: str) -> str:
    """Build a subquery that expands each name into (head, tail) join keys for fuzzy matching.

    Two names share a key if and only if, ignoring ASCII case, both consist of the same prefix, at
    most one code point, and the same suffix.
    """
    return f"""(
    SELECT * EXCLUDE cut, left(folded, cut) AS head,
           unnest([substr(folded, cut + 1), substr(folded, cut + 2)]) AS tail
    FROM (SELECT *, {_LOWERCASE_CHAR_ID} AS folded, unnest(generate_series(0, length(char_id))) AS cut
          FROM {relation}))"""


MISSPELLED_NAME_MATCHES = f"""
WITH strangers AS (
    SELECT char_id, count(*) AS row_count
    FROM (SELECT char_id FROM reclasses UNION ALL SELECT char_id FROM character_growths
          UNION ALL SELECT char_id FROM character_starts)
    ANTI JOIN character_roster USING (char_id) WHERE char_id IS NOT NULL GROUP BY ALL),
near AS (
    SELECT DISTINCT s.char_id, k.char_id AS candidate, (s.folded <> k.folded)::INT AS edits
    FROM {_fuzzy_match_patterns("strangers")} s
    JOIN {_fuzzy_match_patterns("(SELECT DISTINCT char_id FROM character_roster)")} k USING (head, tail))
SELECT char_id AS unknown_name, row_count, count(candidate) AS candidates,
       first(candidate ORDER BY edits, candidate) AS suggestion, min(edits) AS edits
FROM strangers LEFT JOIN near USING (char_id) GROUP BY char_id, row_count
"""

NAME_VARIANT_GROUPS = f"""
WITH RECURSIVE spellings AS (
    FROM (SELECT game, char_id FROM poll_votes UNION SELECT game, char_id FROM poll_gender)
    WHERE COLUMNS(*) IS NOT NULL),
patterns AS {_fuzzy_match_patterns("spellings")},
near AS (
    SELECT DISTINCT game, a.char_id, b.char_id AS other
    FROM patterns a JOIN patterns b USING (game, head, tail) WHERE a.char_id <> b.char_id),
chained AS (
    FROM near
    UNION
    SELECT c.game, c.char_id, n.other
    FROM chained c JOIN near n ON n.game = c.game AND n.char_id = c.other)
SELECT game, char_id, min(other) AS group_name, count(*) AS group_size FROM chained GROUP BY ALL
"""
