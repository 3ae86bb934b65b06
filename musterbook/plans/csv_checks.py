"""Inspect and validate input CSV files before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, col, count_if, size, when

from musterbook.datasets import DELIVERED_TABLES, POLL_ENTRY_KEY, POLL
from musterbook.operators.validation import (
    MISTYPED_FIELDS_COLUMN,
    cast_fields,
    find_invalid_values,
)
from musterbook.schema import Field, Table
from musterbook.sources.database import publish_table
from musterbook.sources.deliveries import (
    RECORD_ORDER,
    explode_records,
    inspect_headers,
    read_input_files,
    read_records,
    unusable_files,
)
from musterbook.workspace import resolve_output_folder


def _get_distinct_fields(tables: tuple[Table, ...]) -> list[Field]:
    """Return the distinct fields across all tables, with the poll entry key fields first."""
    fields = dict.fromkeys(field for table in tables for field in table.fields)
    return sorted(fields, key=lambda field: field.name not in POLL_ENTRY_KEY)


def csv_record_scan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read all records from usable files as raw strings, mapping columns by header name.

    Files that are empty or lack a declared column are reported in ``target`` as ``unusable_files``.
    """
    input_files = read_input_files(spark, source)
    report_dir = resolve_output_folder(spark, target, "file-report")
    publish_table(
        unusable_files(input_files, DELIVERED_TABLES), report_dir, "unusable_files"
    )
    column_names = [field.name for field in _get_distinct_fields(DELIVERED_TABLES)]
    return read_records(input_files, DELIVERED_TABLES).select(
        *RECORD_ORDER, "kind", *column_names
    )


def csv_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each file's header against its schema and count records with too few or many fields."""
    files = inspect_headers(read_input_files(spark, source), DELIVERED_TABLES)
    has_header = col("missing").isNotNull()
    matched_columns = F.filter(
        "header", lambda column: array_contains("declared", column)
    )
    header_checks = {
        "missing_columns": array_join("missing", ","),
        "extra_columns": when(has_header, size("header") - size(matched_columns)),
    }
    checked_files = files.withColumns(header_checks).select(
        "file_id",
        "status",
        *header_checks,
        size("header").alias("width"),
        when(has_header, col("content")).alias("content"),
    )
    field_count = size("fields")
    is_record = col("record_no") > 0
    count_conditions = {
        "records": is_record,
        "short_records": field_count < col("width"),
        "long_records": field_count > col("width"),
    }
    was_parsed = col("missing_columns").isNotNull()
    return (
        explode_records(checked_files)
        .groupBy("file_id", "status", *header_checks)
        .agg(
            *(
                when(was_parsed, count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def csv_typed_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Cast poll records to their declared types and count the failed casts per record."""
    fields = _get_distinct_fields(POLL.tables)
    typed_records = cast_fields(
        read_records(read_input_files(spark, source), POLL.tables), fields
    )
    failed_count = size(MISTYPED_FIELDS_COLUMN).alias("failed_fields")
    return typed_records.select(
        *RECORD_ORDER, "kind", *(field.name for field in fields), failed_count
    )


def csv_domain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find CSV values that are invalid integers or boolean flags, out of range, or too long."""
    records = read_records(read_input_files(spark, source), DELIVERED_TABLES)
    violations = find_invalid_values(records, _get_distinct_fields(DELIVERED_TABLES))
    return violations.select(*RECORD_ORDER, "column_name", "raw_text", "problem")
