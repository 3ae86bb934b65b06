"""Validate DataFrames against a table's declared schema and constraints.

The single-rule functions return the invalid rows with details added. ``find_violations`` applies
every rule independently, and ``split_valid_invalid`` decides which rows a load accepts. ``parents``
maps each parent table's name to its DataFrame. ``order_by`` names the columns that define arrival
order; together they must be unique and non-null.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from musterbook.functions.columns import all_not_null, any_of, array_literal
from musterbook.functions.conversion import conversion_error_code, try_cast_field
from musterbook.operators.joins import fits_broadcast, lookup_join
from musterbook.schema import (
    ExclusiveFlags,
    Field,
    ForeignKey,
    ParentRule,
    RowRule,
    Table,
)
from musterbook.workspace import run_concurrently, store_sized

REQUIRED = "required"
TYPE = "type"
LENGTH = "length"
REFERENCE = "reference"
ROW_RULE = "row_rule"
KEY = "key"

# Column added by ``cast_fields``, listing the fields that failed to cast.
MISTYPED_FIELDS_COLUMN = "mistyped_fields"
# Column holding each row's table name when several tables are validated together.
DECLARED_AS = "declared_as"

# Parent DataFrames by table name, plus lookups cached by ``shared_lookups``, by foreign key.
ParentTables = Mapping[str | ForeignKey, DataFrame]


@dataclass(frozen=True)
class Check:
    """A single row-level check for a rule. A null ``failed`` counts as a pass."""

    rule: str
    columns: tuple[str, ...]
    failed: Column
    message: str


def _required_checks(table: Table) -> list[Check]:
    checks = []
    for field in table.fields:
        if field.required:
            value = col(field.name)
            is_missing = (
                value.isNull() | (value == "") if field.is_text else value.isNull()
            )
            checks.append(
                Check(REQUIRED, (field.name,), is_missing, f"{field.name} has no value")
            )
    return checks


def _type_checks(table: Table) -> list[Check]:
    return [
        Check(
            TYPE,
            (field.name,),
            array_contains(MISTYPED_FIELDS_COLUMN, field.name),
            f"{field.name} is not a valid {field.data_type.typeName()}",
        )
        for field in table.fields
        if not field.is_text
    ]


def _length_checks(table: Table) -> list[Check]:
    return [
        Check(
            LENGTH,
            (field.name,),
            length(field.name) > field.max_length,
            f"{field.name} is longer than {field.max_length}",
        )
        for field in table.fields
        if field.max_length is not None
    ]


def _match_column_name(link: ForeignKey, rule: ParentRule | None = None) -> str:
    """Return the name of the column flagging a parent match that satisfies ``rule``, if given."""
    condition = (rule.flag, str(rule.value)) if rule else ()
    return "_".join(
        ("_found", *link.columns, link.parent, *link.parent_columns, *condition)
    )


def _build_parent_lookup(
    parent_df: DataFrame, link: ForeignKey, rules: Sequence[ParentRule]
) -> DataFrame:
    """Return one row per parent key, with match flags for the foreign key and its ``rules``."""
    keys = [
        col(parent_col).alias(child_col)
        for child_col, parent_col in zip(link.columns, link.parent_columns)
    ]
    match_flags = {
        _match_column_name(link, r): bool_or(col(r.flag) == r.value) for r in rules
    }
    match_flags[_match_column_name(link)] = lit(True)
    return parent_df.groupBy(*keys).agg(*(v.alias(k) for k, v in match_flags.items()))


def _join_parent_lookups(
    rows: DataFrame,
    parents: ParentTables,
    foreign_keys: Sequence[ForeignKey],
    rules: Sequence[RowRule],
) -> DataFrame:
    """Join one lookup per foreign key, shared by its reference check and all row rules using it."""
    rules_by_link: dict[ForeignKey, list[ParentRule]] = {
        link: [] for link in foreign_keys
    }
    for rule in rules:
        if isinstance(rule, ParentRule):
            rules_by_link.setdefault(rule.link, []).append(rule)
    joined_df = rows
    for link, link_rules in rules_by_link.items():
        if link in parents:
            lookup_df = parents[link]
        elif link in foreign_keys:
            lookup_df = _build_parent_lookup(parents[link.parent], link, link_rules)
        else:
            # Row rules treat a parent row without the required flag as missing, so filter it out.
            has_flag = any_of(col(r.flag) == r.value for r in link_rules)
            lookup_df = _build_parent_lookup(
                parents[link.parent].filter(has_flag), link, link_rules
            )
        joined_df = lookup_join(joined_df, lookup_df, link.columns, "left", like=rows)
    return joined_df


@contextmanager
def shared_lookups(
    parents: ParentTables, tables: Sequence[Table]
) -> Iterator[ParentTables]:
    """Yield ``parents`` plus cached lookups, so a large parent is read once for all ``tables``.

    A lookup that several tables need and that is too large to broadcast is persisted to executor
    disk, partitioned by its key, so their joins do not aggregate and shuffle it again.
    """
    usage_counts = Counter(link for table in tables for link in table.foreign_keys)
    rules = [
        rule
        for table in tables
        for rule in table.row_rules
        if isinstance(rule, ParentRule)
    ]
    cached_lookups: dict[ForeignKey, DataFrame] = {}
    try:
        for link in (link for link, count in usage_counts.items() if count > 1):
            lookup_df = _build_parent_lookup(
                parents[link.parent], link, [r for r in rules if r.link == link]
            )
            if not fits_broadcast(lookup_df):
                cached_lookups[link] = lookup_df.persist(StorageLevel.DISK_ONLY)
                # The planner only uses a cached result's partitioning once it is fully materialized.
                lookup_df.count()
        yield {**parents, **cached_lookups}
    finally:
        for lookup_df in cached_lookups.values():
            lookup_df.unpersist()


def materialize_parent_lookups(
    parents: ParentTables, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Materialize each parent once, as the distinct values of the columns ``tables`` reference."""
    referenced_cols: dict[str, set[str]] = {}
    for table in tables:
        for link in table.foreign_keys:
            referenced_cols.setdefault(link.parent, set()).update(link.parent_columns)
        for rule in table.row_rules:
            if isinstance(rule, ParentRule):
                columns = (*rule.link.parent_columns, rule.flag)
                referenced_cols.setdefault(rule.link.parent, set()).update(columns)
    lookups = [
        parents[name].select(*sorted(referenced_cols[name])).distinct()
        for name in referenced_cols
    ]
    materialized = (
        run_concurrently(lookups[0].sparkSession, store_sized, lookups)
        if lookups
        else []
    )
    return dict(zip(referenced_cols, materialized))


def _foreign_key_check(link: ForeignKey) -> Check:
    is_orphan = all_not_null(link.columns) & col(_match_column_name(link)).isNull()
    message = f"{', '.join(link.columns)} not found in {link.parent}"
    return Check(REFERENCE, link.columns, is_orphan, message)


def _violates_rule(rule: RowRule) -> Column:
    if isinstance(rule, ExclusiveFlags):
        return col(rule.columns[0]) == col(rule.columns[1])
    return coalesce(_match_column_name(rule.link, rule), lit(False)) != rule.must_exist


def _problem_label(rule: RowRule) -> Column:
    if isinstance(rule, ExclusiveFlags):
        return when(col(rule.columns[0]), "both").otherwise("neither")
    return lit(rule.problem)


def _row_rule_checks(table: Table) -> list[Check]:
    # Skip rows with a null in any row rule column; the required-value checks handle those.
    inputs_not_null = all_not_null(
        column for rule in table.row_rules for column in rule.columns
    )
    return [
        Check(
            ROW_RULE, rule.columns, inputs_not_null & _violates_rule(rule), rule.message
        )
        for rule in table.row_rules
    ]


def _prepare_checks(
    rows: DataFrame, table: Table, parents: ParentTables
) -> tuple[DataFrame, list[Check]]:
    """Return the rows joined to their parent lookups, and all non-key checks in precedence order."""
    value_checks = _required_checks(table)
    if MISTYPED_FIELDS_COLUMN in rows.columns:
        # A failed cast also produces null, but is a type error rather than a missing value.
        value_checks = _type_checks(table) + [
            replace(
                check,
                failed=check.failed
                & ~array_contains(MISTYPED_FIELDS_COLUMN, check.columns[0]),
            )
            for check in value_checks
        ]
    checks = [
        *value_checks,
        *_length_checks(table),
        *map(_foreign_key_check, table.foreign_keys),
        *_row_rule_checks(table),
    ]
    return (
        _join_parent_lookups(rows, parents, table.foreign_keys, table.row_rules),
        checks,
    )


def _duplicate_key_check(
    rows: DataFrame, table: Table, order_by: Sequence[str]
) -> tuple[DataFrame, Check]:
    """Return the duplicate keys and a check that fails all but the first row of each.

    The duplicate keys must be joined to the rows before the check is evaluated.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    duplicate_keys = (
        rows.groupBy(*table.key)
        .agg(F.min(sort_key).alias("_first_claim"), F.count("*").alias("_claims"))
        .filter(col("_claims") > 1)
        .drop("_claims")
    )
    message = f"an earlier row has the same {', '.join(table.key)}"
    return duplicate_keys, Check(
        KEY, table.key, col("_first_claim") < sort_key, message
    )


def _explode_failures(
    rows: DataFrame,
    keep_cols: Sequence[str],
    failures: Sequence[tuple[Column, Sequence[Column]]],
    detail_schema: str,
) -> DataFrame:
    """Return one row per input row and failure: ``keep_cols``, then the failure's details."""
    details = [
        when(failed, struct(*values).cast(f"struct<{detail_schema}>"))
        for failed, values in failures
    ]
    failure_array = array_compact(
        array(*details).cast(f"array<struct<{detail_schema}>>")
    )
    return rows.filter(any_of(failed for failed, _ in failures)).select(
        *keep_cols, inline(failure_array)
    )


def _first_failure(checks: Sequence[Check]) -> list[Column]:
    """Return the rule_name, column_name and message columns for a row's first failed check."""
    first_index = coalesce(
        *(when(check.failed, index) for index, check in enumerate(checks))
    )
    details = {
        "rule_name": [check.rule for check in checks],
        "column_name": [",".join(check.columns) for check in checks],
        "message": [check.message for check in checks],
    }
    return [
        get(array_literal(values), first_index).alias(name)
        for name, values in details.items()
    ]


def get_declared_rules(table: Table) -> list[str]:
    """Return the names of the rules that apply to the table's typed rows."""
    applicable = {
        REQUIRED: True,
        LENGTH: any(field.is_text for field in table.fields),
        REFERENCE: table.foreign_keys,
        ROW_RULE: table.row_rules,
        KEY: True,
    }
    return [rule for rule, applies in applicable.items() if applies]


def cast_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string columns to their declared types, listing failed casts in ``mistyped_fields``."""
    fields = [field for field in fields if not field.is_text]
    failures = [
        when(conversion_error_code(col(field.name), field).isNotNull(), field.name)
        for field in fields
    ]
    typed_cols = {
        field.name: try_cast_field(col(field.name), field) for field in fields
    }
    mistyped_fields = array_compact(array(*failures).cast("array<string>"))
    return raw_df.withColumns({**typed_cols, MISTYPED_FIELDS_COLUMN: mistyped_fields})


def find_invalid_values(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per value invalid for its field, with column_name, raw_text and problem."""
    failures = []
    for field in fields:
        error_code = conversion_error_code(col(field.name), field)
        failures.append(
            (error_code.isNotNull(), [lit(field.name), col(field.name), error_code])
        )
    detail_schema = "column_name string, raw_text string, problem string"
    return _explode_failures(raw_df, raw_df.columns, failures, detail_schema)


def missing_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per required value that is null or an empty string, with its column_name."""
    failures = [
        (check.failed, [lit(check.columns[0])]) for check in _required_checks(table)
    ]
    return _explode_failures(rows, rows.columns, failures, "column_name string")


def overlong_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per string that is too long, with column_name, text_length and max_length."""
    max_lengths = {field.name: field.max_length for field in table.fields}
    failures = [
        (check.failed, [lit(name), length(name), lit(max_lengths[name])])
        for check in _length_checks(table)
        for name in check.columns
    ]
    detail_schema = "column_name string, text_length int, max_length int"
    return _explode_failures(rows, rows.columns, failures, detail_schema)


def find_foreign_key_violations(
    rows: DataFrame, table: Table, parents: ParentTables
) -> DataFrame:
    """Return one row per orphaned foreign key, with column_name, missing_value and parent_table.

    A key containing a null passes. Composite keys are reported as comma-separated values.
    """
    failures = [
        (
            _foreign_key_check(link).failed,
            [
                lit(",".join(link.columns)),
                concat_ws(",", *link.columns),
                lit(link.parent),
            ],
        )
        for link in table.foreign_keys
    ]
    joined_df = _join_parent_lookups(rows, parents, table.foreign_keys, ())
    detail_schema = "column_name string, missing_value string, parent_table string"
    return _explode_failures(joined_df, rows.columns, failures, detail_schema)


def find_row_rule_violations(
    rows: DataFrame, table: Table | Sequence[Table], parents: ParentTables
) -> DataFrame:
    """Return the rows that violate a row rule, with the ``problem`` of the first violation.

    A null key matches no parent row, so it violates any rule that requires one. Given several
    tables, each row is checked against the table named in its ``declared_as`` column, and all
    tables share one lookup per foreign key.
    """
    if isinstance(table, Table):
        scoped_rules = [(rule, lit(True)) for rule in table.row_rules]
    else:
        scoped_rules = [
            (rule, col(DECLARED_AS) == tbl.name)
            for tbl in table
            for rule in tbl.row_rules
        ]
    problems = [
        when(applies & _violates_rule(rule), _problem_label(rule))
        for rule, applies in scoped_rules
    ]
    return (
        _join_parent_lookups(rows, parents, (), [rule for rule, _ in scoped_rules])
        .select(
            *rows.columns,
            coalesce(*problems, lit(None).cast("string")).alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def key_collisions(rows: DataFrame, table: Table, row_id: str = "row_id") -> DataFrame:
    """Return the rows with a null or duplicate key, with problem, key_rows and first_row_id.

    ``problem`` is 'null_key' if any key column is null, 'copy' if all rows with the key are equal
    in every field, and otherwise 'conflict'.
    """
    non_key_cols = [name for name in table.columns if name not in table.key]
    all_equal = (
        F.min(struct(*non_key_cols)) == F.max(struct(*non_key_cols))
        if non_key_cols
        else lit(True)
    )
    duplicate_keys = (
        rows.groupBy(*table.key)
        .agg(
            when(all_equal, "copy").otherwise("conflict").alias("problem"),
            F.count("*").alias("key_rows"),
            F.min(row_id).alias("first_row_id"),
        )
        .filter(col("key_rows") > 1)
    )
    problem = when(all_not_null(table.key), col("problem")).otherwise("null_key")
    return (
        lookup_join(rows.select(row_id, *table.key), duplicate_keys, table.key, "left")
        .select(
            row_id, *table.key, problem.alias("problem"), "key_rows", "first_row_id"
        )
        .filter(col("problem").isNotNull())
    )


def find_violations(
    rows: DataFrame,
    table: Table,
    parents: ParentTables,
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return one row per input row and violated rule: ``order_by``, rule_name, row_key and message.

    Rules are checked independently, so a row is a duplicate even if the earlier row with the same
    key is invalid.
    """
    joined_df, checks = _prepare_checks(rows, table, parents)
    duplicate_keys, key_check = _duplicate_key_check(rows, table, order_by)
    joined_df = lookup_join(joined_df, duplicate_keys, table.key, "left", like=rows)
    checks_by_rule: dict[str, list[Check]] = {}
    for check in (*checks, key_check):
        checks_by_rule.setdefault(check.rule, []).append(check)
    failures = [
        (
            any_of(check.failed for check in rule_checks),
            [
                lit(rule),
                to_json(struct(*table.key), {"ignoreNullFields": "false"}),
                concat_ws(
                    "; ", *(when(check.failed, check.message) for check in rule_checks)
                ),
            ],
        )
        for rule, rule_checks in checks_by_rule.items()
    ]
    return _explode_failures(
        joined_df,
        order_by,
        failures,
        "rule_name string, row_key string, message string",
    )


def with_first_violation(
    rows: DataFrame,
    table: Table,
    parents: ParentTables,
    rules: Sequence[str] | None = None,
) -> DataFrame:
    """Add rule_name, column_name and message for each row's first violation, or nulls if valid.

    Rows are validated individually, so key uniqueness is not checked. If given, ``rules`` limits
    which of the other rules are applied.
    """
    joined_df, checks = _prepare_checks(rows, table, parents)
    selected_checks = [
        check for check in checks if rules is None or check.rule in rules
    ]
    return joined_df.select(*rows.columns, *_first_failure(selected_checks))


def split_valid_invalid(
    rows: DataFrame,
    table: Table,
    parents: ParentTables,
    order_by: Sequence[str] = ("row_id",),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected, annotating rejects as ``with_first_violation`` does.

    Only rows that pass all other rules are deduplicated by key, so an invalid row does not cause a
    later valid one to be rejected.
    """
    checked_df = store_sized(with_first_violation(rows, table, parents))
    is_invalid = col("rule_name").isNotNull()
    valid_df = checked_df.filter(~is_invalid).select(*rows.columns)
    # Finding duplicate keys reads only the key columns, and there are usually few duplicates.
    duplicate_keys, key_check = _duplicate_key_check(valid_df, table, order_by)
    duplicate_keys = store_sized(duplicate_keys)
    joined_df = lookup_join(valid_df, duplicate_keys, table.key, "left")
    is_duplicate = coalesce(key_check.failed, lit(False))
    key_violation = _first_failure([key_check])
    if fits_broadcast(duplicate_keys):
        # Find invalid and duplicate rows in one pass. If a row is both, report its non-key violation.
        reason_pairs = zip(("rule_name", "column_name", "message"), key_violation)
        reason_cols = [
            coalesce(name, fallback).alias(name) for name, fallback in reason_pairs
        ]
        rejected_df = lookup_join(checked_df, duplicate_keys, table.key, "left").filter(
            is_invalid | is_duplicate
        )
        rejected_df = rejected_df.select(*rows.columns, *reason_cols)
    else:
        # A second scan is cheaper than sending the invalid rows through the join's shuffle and sort.
        duplicates_df = joined_df.filter(is_duplicate).select(
            *rows.columns, *key_violation
        )
        rejected_df = checked_df.filter(is_invalid).unionByName(duplicates_df)
    return joined_df.filter(~is_duplicate).select(*rows.columns), rejected_df
