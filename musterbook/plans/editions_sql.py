"""DuckDB SQL equivalents of the edition jobs."""

from dataclasses import dataclass

from musterbook.plans.csv_checks_sql import FILE_LINES, parse_flag, parse_integer
from musterbook.plans.inputs_sql import STAT_NAMES, first_row_per_key, union_all


@dataclass(frozen=True)
class _TableSpec:
    name: str
    deliveries: str
    columns: str
    key: str
    rule: str = "true"
    stored: str | None = None


def _stat_columns(prefix: str, stats: tuple[str, ...] = STAT_NAMES) -> str:
    return " ".join(f"{prefix}_{stat}" for stat in stats)


_ROUTE_COLUMNS = "route_a route_b route_c"
_START_COLUMNS = f"chapter class_name base_level {_stat_columns('base')}"
_IS_KNOWN_CLASS = "class_name IN (SELECT class_name FROM {edition}_classes)"
_IS_BASE_CLASS = (
    "base_class IN (SELECT class_name FROM {edition}_classes WHERE NOT is_promoted)"
)
_IS_PROMOTED_CLASS = (
    "promoted_class IN (SELECT class_name FROM {edition}_classes WHERE is_promoted)"
)
_IS_ADULT = "char_id IN (SELECT char_id FROM {edition}_characters WHERE NOT is_child)"
_IS_CHILD = "char_id IN (SELECT char_id FROM {edition}_characters WHERE is_child)"

_CLASSES_SPEC = _TableSpec(
    "classes",
    "catalog_files",
    "class_name is_east is_west is_promoted is_special can_be_male can_be_female description",
    "class_name",
)
_CLASS_DETAIL_SPECS = (
    _TableSpec(
        "weapon_types",
        "catalog_files",
        "weapon_type west_name east_name",
        "weapon_type",
    ),
    _TableSpec(
        "class_promotions",
        "catalog_files",
        "promoted_class base_class",
        "promoted_class, base_class",
        f"{_IS_BASE_CLASS} AND {_IS_PROMOTED_CLASS}",
    ),
    _TableSpec(
        "class_stats",
        "catalog_files",
        f"class_name {_stat_columns('base')} base_mov hit_boost avo_boost crt_boost cev_boost "
        f"{_stat_columns('growth')} {_stat_columns('max')}",
        "class_name",
        _IS_KNOWN_CLASS,
    ),
    _TableSpec(
        "class_weapons",
        "catalog_files",
        "class_name weapon_type max_rank",
        "class_name, weapon_type",
        _IS_KNOWN_CLASS
        + " AND weapon_type IN (SELECT weapon_type FROM new_weapon_types)",
    ),
)
_CHARACTER_SPECS = (
    _TableSpec(
        "characters",
        "roster_files",
        f"char_id english_name is_male is_female {_ROUTE_COLUMNS} is_child class_name birthday_day "
        "birthday_month description",
        "char_id",
        _IS_KNOWN_CLASS + " AND is_male <> is_female",
        "character_roster",
    ),
    _TableSpec(
        "reclasses",
        "roster_files",
        "char_id base_class",
        "char_id, base_class",
        _IS_BASE_CLASS + " AND char_id IN (SELECT char_id FROM {edition}_characters)",
        "reclasses",
    ),
    _TableSpec(
        "adult_growths",
        "roster_files",
        f"char_id {_stat_columns('growth')} {_stat_columns('mod', STAT_NAMES[1:])}",
        "char_id",
        _IS_ADULT,
        "(FROM character_growths WHERE NOT child_file)",
    ),
    _TableSpec(
        "child_growths",
        "roster_files",
        f"char_id {_stat_columns('growth')}",
        "char_id",
        _IS_CHILD,
        "(FROM character_growths WHERE child_file)",
    ),
    _TableSpec(
        "adult_starts",
        "roster_files",
        f"char_id {_ROUTE_COLUMNS} {_START_COLUMNS}",
        "char_id, route_a, route_b, route_c, chapter",
        f"{_IS_ADULT} AND {_IS_KNOWN_CLASS}",
        "(FROM character_starts WHERE NOT child_file)",
    ),
    _TableSpec(
        "child_starts",
        "roster_files",
        f"char_id {_START_COLUMNS}",
        "char_id",
        f"{_IS_CHILD} AND {_IS_KNOWN_CLASS}",
        "(FROM character_starts WHERE child_file)",
    ),
)

_MAX_TEXT_LENGTHS = {
    **dict.fromkeys(
        "char_id english_name class_name base_class promoted_class".split(), 64
    ),
    **dict.fromkeys("chapter weapon_type west_name east_name".split(), 64),
    "description": 1024,
    "max_rank": 1,
}


def _parse_column(name: str) -> str:
    if name in _MAX_TEXT_LENGTHS:
        return name
    return (
        parse_flag(name)
        if name.startswith(("is_", "can_", "route_"))
        else parse_integer(name)
    )


def _valid_rows_cte(
    kind: _TableSpec, edition: str, relation: str, order_by: str
) -> str:
    """Build a CTE that selects the first row per key among the rows that pass validation."""
    column_checks = " AND ".join(
        (
            f"length({name}) BETWEEN 1 AND {_MAX_TEXT_LENGTHS[name]}"
            if name in _MAX_TEXT_LENGTHS
            else f"{name} IS NOT NULL"
        )
        for name in kind.columns.split()
        if not name.startswith("birthday")
    )
    is_valid = f"{column_checks} AND {kind.rule.format(edition=edition)}"
    return f"{edition}_{kind.name} AS MATERIALIZED {first_row_per_key(relation, kind.key, is_valid, order_by)}"


def _loaded_rows_cte(kind: _TableSpec) -> str:
    columns = kind.columns.split()
    raw_columns = ", ".join(
        f"nullif(fields[list_position(titles, '{c}')], '') AS {c}" for c in columns
    )
    is_parseable = " AND ".join(
        f"({c} IS NULL OR {_parse_column(c)} IS NOT NULL)" for c in columns
    )
    records = f"""(
        SELECT file_id, record_no, {", ".join(f"{_parse_column(name)} AS {name}" for name in columns)}
        FROM (SELECT file_id, record_no, {raw_columns}
              FROM (SELECT file_id, lines[1] AS titles, unnest(lines[2:]) AS fields,
                           generate_subscripts(lines[2:], 1) AS record_no
                    FROM (SELECT file_id, {FILE_LINES} AS lines
                          FROM {kind.deliveries} WHERE kind = '{kind.name}'))
              WHERE list_has_all(titles, {columns}))
        WHERE {is_parseable})"""
    return _valid_rows_cte(kind, "new", records, "file_id, record_no")


ROSTER_FILES_TO_REPORTS = f"""
WITH {", ".join(map(_loaded_rows_cte, (_CLASSES_SPEC, *_CLASS_DETAIL_SPECS, *_CHARACTER_SPECS)))},
reached AS (
    SELECT char_id, base_class AS class_name FROM new_reclasses
    UNION
    SELECT char_id, promoted_class FROM new_reclasses JOIN new_class_promotions USING (base_class))
SELECT 'classes' AS report, * FROM reached
UNION ALL BY NAME
SELECT 'weapons' AS report, weapon_type, count(DISTINCT char_id) AS character_count
FROM reached JOIN new_class_weapons USING (class_name) GROUP BY weapon_type
UNION ALL BY NAME
SELECT 'growth' AS report, char_id, base_level, c1.class_name AS class1, c2.class_name AS class2,
       (s.base_spd::BIGINT - c0.base_spd + c1.base_spd + (c1.growth_spd::BIGINT + g.growth_spd)
        * (19 - base_level::BIGINT) * 0.01)::DECIMAL(18, 4) AS avg1,
       c1.max_spd::BIGINT + mod_spd AS cap1,
       (avg1 + (s.base_spd::BIGINT - c0.base_spd + c2.base_spd)
        + (c2.growth_spd::BIGINT + g.growth_spd) * 0.19)::DECIMAL(18, 4) AS avg2,
       c2.max_spd::BIGINT + mod_spd AS cap2
FROM new_adult_starts s JOIN new_adult_growths g USING (char_id)
JOIN new_class_stats c0 USING (class_name)
CROSS JOIN new_class_promotions
JOIN new_class_stats c1 ON c1.class_name = base_class
JOIN new_class_stats c2 ON c2.class_name = promoted_class
"""


def _diff_query(kind: _TableSpec) -> str:
    key_columns = kind.key.split(", ")
    other_key_columns = [
        name if name in _MAX_TEXT_LENGTHS else f"{name}::INT"
        for name in key_columns[1:]
    ]
    changed_column_exprs = [
        f"IF(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in kind.columns.split()
        if name not in key_columns
    ]
    return f"""
    SELECT '{kind.name}' AS kind, char_id, concat_ws(',', {", ".join([*other_key_columns, "NULL"])}) AS key_rest,
           CASE WHEN o.char_id IS NULL THEN 'added' WHEN n.char_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           IF(change_kind = 'changed', concat_ws(',', {", ".join([*changed_column_exprs, "NULL"])}), '')
               AS changed_columns
    FROM old_{kind.name} o FULL JOIN new_{kind.name} n USING ({kind.key})
    WHERE change_kind <> 'changed' OR changed_columns <> ''"""


ROSTER_REFRESH_CHANGES = f"""
WITH {", ".join(map(_loaded_rows_cte, (_CLASSES_SPEC, *_CHARACTER_SPECS)))},
old_classes AS (FROM class_catalog),
{", ".join(_valid_rows_cte(kind, "old", kind.stored, "row_id") for kind in _CHARACTER_SPECS)}
{union_all(map(_diff_query, _CHARACTER_SPECS))}
"""
