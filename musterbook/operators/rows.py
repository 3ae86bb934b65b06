"""Deduplicate, rank, union and unpivot rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.functions.columns import all_not_null


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so unused columns are pruned
    # from the scan and numeric columns stay in a hash aggregate.
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.where(all_not_null(keys)).groupBy(*keys).agg(*agg_exprs).select(*df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the earliest row for each key, dropping rows with a null in any key column.

    ``order_by`` must be unique within a key. Partial aggregation runs before the shuffle, so
    skewed keys add no extra cost.
    """
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest row for each key; otherwise the same as :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def join_first_per_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Full outer join the earliest row per key of each DataFrame.

    Equivalent to joining :func:`first_per_key` results, but runs as a single aggregation with no
    sort. Apart from ``keys`` and ``order_col``, the inputs must not share column names.
    """
    renamed_dfs = [
        df.withColumnRenamed(order_col, f"_order{n}") for n, df in enumerate(dfs)
    ]
    agg_exprs = [
        min_by(name, f"_order{n}").alias(name)
        for n, df in enumerate(dfs)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    return (
        union_by_name(renamed_dfs)
        .where(all_not_null(keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    cases: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and case.

    Each row has ``id_cols``, the case name in ``label_col``, and the case's value columns.
    """
    structs = [
        struct(
            lit(case).alias(label_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for case, values in cases.items()
    ]
    return df.select(*id_cols, inline(array(*structs)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
