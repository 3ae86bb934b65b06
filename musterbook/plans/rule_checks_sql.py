"""DuckDB SQL for the data quality checks.

The rules are duplicated here intentionally: SQL generated from the table declarations could not
catch errors in those declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from musterbook.plans.inputs_sql import RECLASS_LINKS, STAT_NAMES, union_all

_FOREIGN_KEYS = {
    "class_name": ("class_catalog", "class_name"),
    "base_class": ("class_catalog", "class_name"),
    "promoted_class": ("class_catalog", "class_name"),
    "weapon_type": ("weapon_types", "weapon_type"),
    "char_id": ("character_roster", "char_id"),
}
_MAX_TEXT_LENGTHS = {"description": 1024, "max_rank": 1}

_UNPROMOTED_CLASSES = "(SELECT class_name FROM class_catalog WHERE NOT is_promoted)"
_PROMOTED_CLASSES = "(SELECT class_name FROM class_catalog WHERE is_promoted)"
_CHILD_IDS = (
    "(SELECT char_id FROM character_roster WHERE is_child AND char_id IS NOT NULL)"
)


@dataclass(frozen=True)
class RawTableSpec:
    """A raw table and its validation rules. Column lists are space-separated strings."""

    table: str
    texts: str
    others: str
    key: str
    links: str = ""
    row_fault: str = "false"
    where: str = "true"

    @property
    def rows(self) -> str:
        return f"(SELECT '{self.table}' AS table_name, * FROM {self.table} WHERE {self.where})"

    @property
    def key_columns(self) -> str:
        return ", ".join(self.key.split())

    @property
    def has_key(self) -> str:
        return " AND ".join(f"{column} IS NOT NULL" for column in self.key.split())

    def missing(self) -> dict[str, str]:
        columns = f"{self.texts} {self.others}".split()
        return {column: f"coalesce({column}::VARCHAR, '') = ''" for column in columns}

    def overlong(self) -> dict[str, str]:
        return {
            column: f"length({column}) > {_MAX_TEXT_LENGTHS.get(column, 64)}"
            for column in self.texts.split()
        }

    def dangling(self) -> dict[str, str]:
        parent_keys_sql = "(SELECT p.{1} FROM {0} p WHERE p.{1} IS NOT NULL)"
        return {
            column: f"({column} IS NOT NULL AND {column} NOT IN {parent_keys_sql.format(*_FOREIGN_KEYS[column])})"
            for column in self.links.split()
        }

    def faults(self) -> dict[str, str]:
        """Return the SQL violation predicate for each rule except the primary key rule."""
        return {
            "required": " OR ".join(self.missing().values()),
            "length": " OR ".join(self.overlong().values()),
            "reference": " OR ".join(self.dangling().values()) or "false",
            "row_rule": self.row_fault,
        }


def _stat_columns(prefix: str, skip: int = 0) -> str:
    return " ".join(f"{prefix}_{stat}" for stat in STAT_NAMES[skip:])


_ROUTE_COLUMNS = "route_a route_b route_c"
_ADULT_OPTIONS = {"row_fault": f"char_id IN {_CHILD_IDS}", "where": "NOT child_file"}
_CHILD_OPTIONS = {
    "row_fault": f"char_id IS NOT NULL AND char_id NOT IN {_CHILD_IDS}",
    "where": "child_file",
}
_START_OPTIONS = {"table": "character_starts", "texts": "char_id chapter class_name"}

ROSTER_SPECS = (
    RawTableSpec(
        "character_roster",
        "char_id english_name class_name description",
        f"is_male is_female {_ROUTE_COLUMNS} is_child",
        key="char_id",
        links="class_name",
        row_fault="is_male = is_female",
    ),
    RawTableSpec(
        "reclasses",
        "char_id base_class",
        "",
        key="char_id base_class",
        links="char_id base_class",
        row_fault=f"base_class IS NOT NULL AND base_class NOT IN {_UNPROMOTED_CLASSES}",
    ),
    RawTableSpec(
        "class_promotions",
        "promoted_class base_class",
        "",
        key="promoted_class base_class",
        links="promoted_class base_class",
        row_fault=f"""base_class IS NOT NULL AND promoted_class IS NOT NULL
            AND (base_class NOT IN {_UNPROMOTED_CLASSES} OR promoted_class NOT IN {_PROMOTED_CLASSES})""",
    ),
    RawTableSpec(
        "class_weapons",
        "class_name weapon_type max_rank",
        "",
        key="class_name weapon_type",
        links="class_name weapon_type",
    ),
    RawTableSpec(
        "character_growths",
        "char_id",
        f"{_stat_columns('growth')} {_stat_columns('mod', skip=1)}",
        key="char_id",
        links="char_id",
        **_ADULT_OPTIONS,
    ),
    RawTableSpec(
        "character_growths",
        "char_id",
        _stat_columns("growth"),
        key="char_id",
        links="char_id",
        **_CHILD_OPTIONS,
    ),
    RawTableSpec(
        **_START_OPTIONS,
        others=f"{_ROUTE_COLUMNS} base_level {_stat_columns('base')}",
        key=f"char_id {_ROUTE_COLUMNS} chapter",
        links="char_id class_name",
        **_ADULT_OPTIONS,
    ),
    RawTableSpec(
        **_START_OPTIONS,
        others=f"base_level {_stat_columns('base')}",
        key="char_id",
        links="char_id class_name",
        **_CHILD_OPTIONS,
    ),
)
POLL_SPECS = (
    RawTableSpec("poll_votes", "char_id game", "ranking votes", "char_id game"),
    RawTableSpec("poll_gender", "char_id game", "is_male is_female", "char_id game"),
)
_ALL_SPECS = (*ROSTER_SPECS, *POLL_SPECS)

REQUIRED_VALUE_VIOLATIONS = union_all(
    f"SELECT table_name, row_id, '{column}' AS column_name FROM {spec.rows} WHERE {condition}"
    for spec in _ALL_SPECS
    for column, condition in spec.missing().items()
)

TEXT_LENGTH_VIOLATIONS = union_all(
    f"""SELECT table_name, row_id, '{column}' AS column_name, length({column})::INT AS text_length,
        {_MAX_TEXT_LENGTHS.get(column, 64)} AS max_length FROM {spec.rows} WHERE {condition}"""
    for spec in _ALL_SPECS
    for column, condition in spec.overlong().items()
)

PRIMARY_KEY_VIOLATIONS = union_all(
    f"""SELECT table_name, row_id, 'null_key' AS problem, NULL::BIGINT AS key_rows,
               NULL::BIGINT AS first_row_id
        FROM {spec.rows} WHERE NOT ({spec.has_key})
        UNION ALL
        SELECT table_name, row_id,
               IF(count(DISTINCT content) OVER same_key = 1, 'copy', 'conflict'),
               count(*) OVER same_key AS key_rows, min(row_id) OVER same_key
        FROM (SELECT *, to_json(row(*COLUMNS(* EXCLUDE row_id)))::VARCHAR AS content
              FROM {spec.rows} WHERE {spec.has_key})
        WINDOW same_key AS (PARTITION BY {spec.key_columns}) QUALIFY key_rows > 1"""
    for spec in _ALL_SPECS
)

FOREIGN_KEY_VIOLATIONS = union_all(
    f"""SELECT table_name, row_id, '{column}' AS column_name, {column} AS missing_value,
        '{_FOREIGN_KEYS[column][0]}' AS parent_table FROM {spec.rows} WHERE {condition}"""
    for spec in ROSTER_SPECS
    for column, condition in spec.dangling().items()
)

SINGLE_GENDER_VIOLATIONS = """
SELECT row_id, char_id, IF(is_male, 'both', 'neither') AS problem
FROM character_roster WHERE is_male = is_female
"""

RECLASS_BASE_VIOLATIONS = """
SELECT row_id, char_id, base_class, IF(is_promoted, 'promoted_class', 'unknown_class') AS problem
FROM reclasses LEFT JOIN class_catalog ON class_name = base_class
WHERE base_class IS NOT NULL AND is_promoted IS NOT FALSE
"""

CHILD_FILE_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, row_id, char_id,
               IF(child_file, 'not_a_child', 'child_in_adult_file') AS problem
        FROM {table} WHERE char_id IS NOT NULL AND child_file <> (char_id IN {_CHILD_IDS})"""
    for table in ("character_growths", "character_starts")
)

PROMOTION_EDGE_VIOLATIONS = f"""
SELECT row_id, base_class, promoted_class,
       CASE WHEN (base_class IN {_UNPROMOTED_CLASSES}) IS NOT TRUE THEN 'bad_source'
            WHEN (promoted_class IN {_PROMOTED_CLASSES}) IS NOT TRUE THEN 'bad_target' END AS problem,
       (SELECT count(*) FROM {RECLASS_LINKS} l WHERE l.base_class = e.base_class) AS characters
FROM class_promotions e WHERE problem IS NOT NULL
"""


def rule_violations_sql(specs: tuple[RawTableSpec, ...]) -> str:
    """Build SQL that returns (table_name, row_id, rule_name) for every rule a row violates."""

    def build_conditions(spec: RawTableSpec) -> dict[str, str]:
        first_row_id = f"min(row_id) OVER (PARTITION BY {spec.key_columns})"
        return {**spec.faults(), "key": f"{spec.has_key} AND row_id > {first_row_id}"}

    return union_all(
        f"""SELECT table_name, row_id, '{rule}' AS rule_name
            FROM (SELECT *, {condition} AS broken FROM {spec.rows}) WHERE broken"""
        for spec in specs
        for rule, condition in build_conditions(spec).items()
    )


# The roster violation report without the message column, whose wording is unspecified.
ROSTER_RULE_VIOLATIONS = rule_violations_sql(ROSTER_SPECS)
