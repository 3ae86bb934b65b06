"""Data quality reports on raw rows, one per rule type. The rules are declared in ``datasets``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from musterbook import datasets
from musterbook.loader import VIOLATIONS, audit_dataset
from musterbook.operators import validation
from musterbook.operators.joins import lookup_join, materialize_if_small
from musterbook.operators.membership import distinct_links
from musterbook.operators.rows import union_by_name
from musterbook.schema import Table
from musterbook.sources.tables import read_declared, read_parent_tables, read_table
from musterbook.workspace import resolve_output_folder

_RAW_TABLES = (*datasets.MANUAL_TABLES, *datasets.POLL_REPORTS.tables)


def _union_table_violations(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    check: Callable[[DataFrame, Table], DataFrame],
    *detail_columns: str,
) -> DataFrame:
    """Run ``check`` on each table and union the violations, identified by table_name and row_id."""
    return union_by_name(
        check(read_declared(spark, data_dir, table), table).select(
            lit(table.source).alias("table_name"), "row_id", *detail_columns
        )
        for table in tables
    )


def _find_row_rule_violations(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    df = read_declared(spark, data_dir, table)
    return validation.find_row_rule_violations(
        df, table, read_parent_tables(spark, data_dir, table)
    )


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required values that are null or empty strings."""
    return _union_table_violations(
        spark, data_dir, _RAW_TABLES, validation.missing_values, "column_name"
    )


def text_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length, measured in code points."""
    detail_columns = ("column_name", "text_length", "max_length")
    return _union_table_violations(
        spark, data_dir, _RAW_TABLES, validation.overlong_values, *detail_columns
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null or duplicate key, distinguishing exact duplicates from conflicts."""
    detail_columns = ("problem", "key_rows", "first_row_id")
    return _union_table_violations(
        spark, data_dir, _RAW_TABLES, validation.key_collisions, *detail_columns
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class, weapon and character references in roster tables that have no parent row."""

    def check_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
        return validation.find_foreign_key_violations(
            df, table, read_parent_tables(spark, data_dir, table)
        )

    detail_columns = ("column_name", "missing_value", "parent_table")
    return _union_table_violations(
        spark, data_dir, datasets.MANUAL_TABLES, check_foreign_keys, *detail_columns
    )


def single_gender_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster rows with both gender flags set, or neither."""
    violations_df = _find_row_rule_violations(
        spark, data_dir, datasets.CHARACTER_ROSTER
    )
    return violations_df.select("row_id", "char_id", "problem")


def reclass_base_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reclass links whose base class is promoted or missing from the catalog."""
    violations_df = _find_row_rule_violations(spark, data_dir, datasets.RECLASSES)
    return violations_df.filter(col("base_class").isNotNull())


def child_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stat rows that put a child in an adult file or a non-child in a child file."""
    tables = datasets.STAT_TABLES
    # Union before the lookup joins. Otherwise the inputs would be co-partitioned, and each task of
    # the union would run the joins for every table.
    stats_df = union_by_name(
        read_declared(spark, data_dir, table).select(
            lit(table.name).alias(validation.DECLARED_AS),
            lit(table.source).alias("table_name"),
            "row_id",
            "char_id",
        )
        for table in tables
    )
    parent_names = {name for table in tables for name in table.parents}
    parent_dfs = {name: read_table(spark, data_dir, name) for name in parent_names}
    non_null_df = stats_df.filter(col("char_id").isNotNull())
    violations_df = validation.find_row_rule_violations(non_null_df, tables, parent_dfs)
    return violations_df.select("table_name", "row_id", "char_id", "problem")


def promotion_edge_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotion edges that do not lead from an unpromoted class to a promoted class.

    ``characters`` counts the characters linked to the edge's base class, to help prioritize fixes.
    """
    violations_df = materialize_if_small(
        _find_row_rule_violations(spark, data_dir, datasets.CLASS_PROMOTIONS)
    )
    links_df = read_table(spark, data_dir, "reclasses")
    affected_df = lookup_join(
        links_df, violations_df.select("base_class"), "base_class", "left_semi"
    )
    character_counts_df = (
        distinct_links(affected_df)
        .groupBy("base_class")
        .agg(count("*").alias("characters"))
    )
    return (
        violations_df.join(character_counts_df, "base_class", "left")
        .fillna({"characters": 0})
        .select("row_id", "base_class", "promoted_class", "problem", "characters")
    )


def roster_violation_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Dry-run the roster load and return one row per raw row and violated rule.

    Writes the report to ``target`` as ``violations``, with ``violation_counts`` per table and rule.
    """
    output_folder = resolve_output_folder(spark, target, "roster-report")
    report = audit_dataset(spark, datasets.ROSTER, data_dir, output_folder)
    violations_df = report.read(VIOLATIONS).replace(
        datasets.STAT_TABLE_SOURCES, subset="table_name"
    )
    return violations_df.select("table_name", "row_id", "rule_name", "message")
