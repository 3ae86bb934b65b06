"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from musterbook.workspace import materialize

# Disable automatic broadcast joins and AQE coalescing so small tables are planned like large ones.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    return _to_tuples(run_duckdb(data_dir, query))


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples, nulls first. Floats only break ties, as they may differ slightly."""

    def sort_key(row: tuple):
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (1, v) for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(frame: DataFrame) -> list[tuple]:
    return sort_rows(_to_tuples(frame.toArrow()))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(frame: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = frame.toArrow()
    expected = run_duckdb(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [*map(_type_name, actual.schema.types)] == [
        *map(_type_name, expected.schema.types)
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        sort_rows(_to_tuples(actual)), sort_rows(_to_tuples(expected))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def largest_partition_share(frame: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_ids_df = materialize(frame.withColumn("task", spark_partition_id()))
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def physical_plan(frame: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string instead of printing it."""
    sql_utils = frame.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(frame._jdf.queryExecution(), "formatted")


def write_files(directory: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)
