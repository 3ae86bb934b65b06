"""Read tables from a data directory using their declared schemas.

A data directory contains either raw ``<name>.parquet`` tables or a database published by a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from musterbook import datasets
from musterbook.operators.rows import create_small_df, union_by_name
from musterbook.schema import Table
from musterbook.sources import files
from musterbook.sources.database import Database

ROW_ID = "row_id"


def _raw_table_schema(source: str, tables: tuple[Table, ...]) -> str:
    """Build a raw table's DDL schema: ``row_id`` plus the fields of all tables sourced from it."""
    column_types = {ROW_ID: "bigint"}
    for table in tables:
        if table.source == source:
            if table.shared_list:
                column_types[table.shared_list.marker] = "boolean"
            column_types.update(
                (field.name, field.data_type.simpleString()) for field in table.fields
            )
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_RAW_LIST_TABLES = (*datasets.MANUAL_TABLES, *datasets.POLL_REPORTS.tables)
# Poll tables loaded from files can substitute for the timestamped report tables.
_FALLBACK_TABLES = {
    datasets.POLL_VOTES: datasets.VOTES,
    datasets.POLL_GENDER: datasets.GENDER,
}

RAW_SCHEMAS: dict[str, StructType | str] = {
    **{table.name: table.schema for table in datasets.CATALOG_TABLES},
    **{
        table.source: _raw_table_schema(table.source, _RAW_LIST_TABLES)
        for table in _RAW_LIST_TABLES
    },
    "levelup_requests": (
        "request_id bigint, asked_at timestamp, char_id string, stat string, "
        "target_gains int, levels1 int, levels2 int, rate1 int, rate2 int"
    ),
    "csv_files": "file_id bigint, kind string, sent_at timestamp, content string",
    "catalog_files": "file_id bigint, kind string, content string",
    "roster_files": "file_id bigint, kind string, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _as_raw_table(database: Database, name: str) -> DataFrame:
    """Convert published tables back to the schema of the raw table they were loaded from."""
    if name == datasets.CLASS_CATALOG.name and datasets.CLASS_STATS.name in database:
        class_stats = database.read(datasets.CLASS_STATS.name)
        return database.read(name).join(class_stats, "class_name").drop(ROW_ID)
    dfs = []
    for table in (table for table in _RAW_LIST_TABLES if table.source == name):
        stored_table = (
            table if table.name in database else _FALLBACK_TABLES.get(table, table)
        )
        df = database.read(stored_table.name)
        if table.shared_list:
            df = df.withColumn(table.shared_list.marker, lit(table.shared_list.value))
        dfs.append(df)
    if not dfs:
        return database.read(name)
    return union_by_name([create_small_df(database.spark, [], RAW_SCHEMAS[name]), *dfs])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. The schema is inferred from the files only if the table is not built in."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path) and (database := Database(spark, data_dir)).names:
        return _as_raw_table(database, name)
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(files.literal_pattern(path))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_declared(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a declared table's raw rows, selecting ``row_id`` (if present) and then its fields."""
    df = read_table(spark, data_dir, table.source)
    if table.shared_list and table.shared_list.marker:
        df = df.filter(col(table.shared_list.marker) == table.shared_list.value)
    id_columns = [ROW_ID] if ROW_ID in df.columns else []
    return df.select(*id_columns, *table.columns)


def read_parent_tables(
    spark: SparkSession, data_dir: str, table: Table
) -> dict[str, DataFrame]:
    """Read the unfiltered raw tables referenced by ``table``'s validation rules."""
    return {name: read_table(spark, data_dir, name) for name in table.parents}


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each raw or published table in ``data_dir`` as a temp view of the same name."""
    for entry in files.list_names(spark, data_dir):
        if (name := entry.removesuffix(".parquet")) in RAW_SCHEMAS:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    database = Database(spark, data_dir)
    for name in database.tables:
        database.read(name).createOrReplaceTempView(name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read a raw table as a Parquet file stream. The table must already exist."""
    if not files.exists(spark, path := table_path(data_dir, name)):
        raise FileNotFoundError(
            f"{path} does not exist, and only Parquet tables can be streamed"
        )
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).options(**options)
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    return reader.parquet(table_path(files.literal_pattern(data_dir), "{" + name + "}"))
