"""Shared DuckDB subqueries."""

from __future__ import annotations

STAT_NAMES = ("hp", "str", "mag", "skl", "spd", "lck", "def", "res")


def first_row_per_key(
    table: str, key: str, where: str = "true", order: str = "row_id"
) -> str:
    """Build a subquery that keeps the first row per key by ``order``, dropping null keys."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    return f"""(SELECT * FROM {table} WHERE {key_not_null} AND {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


CHARACTERS = first_row_per_key("character_roster", "char_id")
FIRST_GROWTHS = first_row_per_key("character_growths", "char_id")
ADULT_GROWTHS = first_row_per_key("character_growths", "char_id", "NOT child_file")
VOTE_ENTRIES = first_row_per_key("poll_votes", "char_id, game")
GENDER_ENTRIES = first_row_per_key("poll_gender", "char_id, game")
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM levelup_requests)"

SINGLE_GENDER = """CASE WHEN is_male AND NOT is_female THEN 'male'
    WHEN is_female AND NOT is_male THEN 'female' END"""

RECLASS_LINKS = """(SELECT DISTINCT char_id, base_class FROM reclasses
    WHERE char_id IS NOT NULL AND base_class IS NOT NULL)"""

REACHABLE_CLASSES = f"""(
    SELECT char_id, base_class AS class_name, true AS direct FROM {RECLASS_LINKS}
    UNION
    SELECT char_id, promoted_class, false FROM {RECLASS_LINKS} JOIN class_promotions USING (base_class)
    WHERE promoted_class IS NOT NULL)"""

WEAPON_USERS = f"""(
    SELECT char_id, weapon_type, bool_or(direct) AS direct
    FROM {REACHABLE_CLASSES} JOIN class_weapons USING (class_name)
    WHERE weapon_type IS NOT NULL GROUP BY ALL)"""

PROMOTION_PATHS = """(
    SELECT DISTINCT base_class AS class1, promoted_class AS class2 FROM class_promotions
    WHERE base_class IN (SELECT class_name FROM class_catalog)
      AND promoted_class IN (SELECT class_name FROM class_catalog))"""
