"""Parse input CSV files, resolving columns from each file's own header.

A delivery is one input file, represented as a row of (file_id, kind, sent_at, content): ``kind``
identifies the target table and ``file_id`` defines the arrival order. Deliveries are read from a
``csv_files`` table or from a directory of UTF-8 files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from musterbook.functions.csv_text import (
    first_record,
    split_blocks,
    split_fields,
    split_records,
)
from musterbook.schema import Table
from musterbook.sources import files
from musterbook.sources.csv_folder import RECORD_OFFSET_COLUMN, read_csv_folder
from musterbook.sources.tables import read_table, table_path
from musterbook.workspace import repartition_for_compute

RECORD_ORDER = ("file_id", "record_no")
RECORDS_PER_BLOCK = 1000
USABLE = "usable"
FILE_FAULT = "file_fault"


def read_input_files(
    spark: SparkSession,
    source: str,
    required: Sequence[Table] = (),
    name: str | None = None,
) -> DataFrame:
    """Read table ``name`` (default ``csv_files``) from ``source``, falling back to its CSV files.

    A CSV directory must contain a file for each ``required`` table, so that a wrong path is not
    mistaken for empty input.
    """
    name = name or "csv_files"
    if files.exists(spark, table_path(source, name)):
        return read_table(spark, source, name)
    return read_csv_folder(spark, source, [table.kind for table in required])


def _lookup_by_kind(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def inspect_headers(deliveries: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Validate each file's header against the columns declared for its kind.

    Adds the parsed ``header``, the ``declared`` and ``missing`` column titles, and a ``status`` of
    'unknown_kind', 'empty', 'missing_columns' or 'usable'.
    """
    titles_by_kind = {
        table.kind: lit([field.title for field in table.fields]) for table in tables
    }
    status = (
        when(col("declared").isNull(), "unknown_kind")
        .when(col("header").isNull(), "empty")
        .when(size("missing") > 0, "missing_columns")
        .otherwise(USABLE)
    )
    header = split_fields(first_record(col("content")))
    return (
        deliveries.withColumns(
            {"header": header, "declared": _lookup_by_kind(titles_by_kind)}
        )
        .withColumn("missing", array_except("declared", "header"))
        .withColumn("status", status)
    )


def _inspect_files_for_tables(
    deliveries: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    matching_files = deliveries.filter(
        col("kind").isin([table.kind for table in tables])
    )
    return inspect_headers(matching_files, tables)


def _file_metadata_columns(deliveries: DataFrame) -> list[str]:
    return [
        name
        for name in deliveries.columns
        if name not in ("content", RECORD_OFFSET_COLUMN)
    ]


def _file_error() -> Column:
    missing_columns_message = concat(
        lit("the header lacks "), array_join("missing", ", ")
    )
    message = coalesce(missing_columns_message, lit("the file is empty"))
    return when(col("status") != USABLE, message)


def unusable_files(deliveries: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the metadata, status and error message of each unusable file for ``tables``."""
    return (
        _inspect_files_for_tables(deliveries, tables)
        .filter(col("status") != USABLE)
        .select(
            *_file_metadata_columns(deliveries),
            "status",
            _file_error().alias("message"),
        )
        .distinct()
    )


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per record: ``record_no``, raw ``record`` and ``fields``.

    The header is record 0, and a file with no header yields a single row of nulls. Files are first
    split into blocks of records and repartitioned, so a very large file is parsed by many tasks.
    """
    exploded_blocks = posexplode_outer(split_blocks(col("content"), RECORDS_PER_BLOCK))
    blocks = deliveries.select("*", exploded_blocks.alias("block_no", "block")).drop(
        "content"
    )
    offset = (
        col(RECORD_OFFSET_COLUMN)
        if RECORD_OFFSET_COLUMN in deliveries.columns
        else lit(0)
    )

    def parse_record(record: Column, index: Column) -> Column:
        position = col("block_no") * RECORDS_PER_BLOCK + index
        return struct(
            when(position > 0, offset + position).otherwise(0).alias("record_no"),
            record.alias("record"),
            split_fields(record).alias("fields"),
        )

    records = inline_outer(transform(split_records(col("block")), parse_record))
    repartitioned = repartition_for_compute(blocks, "file_id", "block_no", offset)
    return repartitioned.select(*_file_metadata_columns(deliveries), records)


def read_records(
    deliveries: DataFrame, tables: Sequence[Table], include_file_errors: bool = False
) -> DataFrame:
    """Parse the usable files for ``tables`` into rows with one string column per declared field.

    Fields are matched by header title, and are null if empty, absent or not declared for the
    file's kind. Rows also include the file metadata, ``record_no`` and the raw ``record`` text.

    With ``include_file_errors``, unusable files are reported in the same pass. Each yields one row
    with ``record_no`` 0, and only these rows have a non-null ``file_fault``.
    """
    positions: dict[str, dict[str, Column]] = {}
    for table in tables:
        for field in table.fields:
            positions.setdefault(field.name, {})[table.kind] = array_position(
                "header", field.title
            )
    layout = struct(
        *(
            _lookup_by_kind(by_kind).cast("int").alias(name)
            for name, by_kind in positions.items()
        )
    )
    is_usable = col("status") == USABLE
    is_first_split = lit(True)
    if RECORD_OFFSET_COLUMN in deliveries.columns:
        is_first_split = col(RECORD_OFFSET_COLUMN) == 0
    inspected_files = (
        _inspect_files_for_tables(deliveries, tables)
        .filter(is_usable | is_first_split if include_file_errors else is_usable)
        .withColumn("content", when(is_usable, col("content")))
        .select(
            *deliveries.columns, layout.alias("layout"), _file_error().alias(FILE_FAULT)
        )
    )
    records = explode_records(inspected_files).filter(~col("record_no").eqNullSafe(0))
    field_exprs = [
        f"nullif(try_element_at(fields, layout.{name}), '') AS {name}"
        for name in positions
    ]
    return records.selectExpr(
        *_file_metadata_columns(deliveries),
        "coalesce(record_no, 0) AS record_no",
        "record",
        *field_exprs,
        *[FILE_FAULT] * include_file_errors,
    )
