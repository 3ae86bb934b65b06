"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
A side that was just aggregated by the join key does not, and that is the common case in this
library, so hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.columns import (
    all_not_null,
    to_lossless_json,
    array_literal_from_json,
)
from musterbook.workspace import (
    materialize,
    repartition_for_compute,
    store_sized,
    task_count,
)

SMALL_TABLE_ROWS = 10_000
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 10
MAX_SALTS = 4096
ROWS_PER_SORT = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Collect ``df`` into a local relation if it has at most ``max_rows`` rows, else return it.

    Intended for catalog-sized results. Spark overestimates the size of joins and aggregates,
    whereas a local relation has a known size and can be joined without a shuffle.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return df.sparkSession.createDataFrame(head, df.schema)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would fill over half a task, at most two keys per task.

    Key frequencies are estimated from a sample of the key columns. They affect only how rows are
    partitioned, never the result of a join.
    """
    max_hot_keys = 2 * task_count(df.sparkSession)
    sample_df = df.select(xxhash64(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    top_keys_df = (
        sample_df.rollup("key").count().orderBy(desc("count")).limit(max_hot_keys + 1)
    )
    key_counts = dict(top_keys_df.collect())
    threshold = max(key_counts.pop(None, 0) / max_hot_keys, MIN_SAMPLE_HITS)
    return [key for key, count in key_counts.items() if count >= threshold]


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: list[int],
    num_salts: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``skewed_df`` and replicate the other side's once per salt value."""
    # Equal numbers of different widths hash differently, so cast both sides to the same types.
    dtypes = dict(skewed_df.dtypes)
    is_hot = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys)).isin(hot_keys)
    # Derive the salt from the row's content so that partitioning is deterministic on task retry.
    row_salt = pmod(xxhash64(*skewed_df.columns), lit(num_salts)).cast("int")
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        skewed_df.withColumn(salt_col, when(is_hot, row_salt).otherwise(0)),
        replicated_df.withColumn(salt_col, explode(all_salts)),
    )


def _salt_count(df: DataFrame) -> int:
    return min(4 * task_count(df.sparkSession), MAX_SALTS)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts a lookup table that is within the broadcast threshold. A larger one is
    shuffled, and hot keys are salted with a hash of the whole row. Exact duplicates get the same
    salt, so aggregate or drop them first. ``how`` is inner, left, left_semi or left_anti.

    If ``df`` is expensive to compute, pass its source table as ``like`` to detect hot keys there.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        []
        if fits_broadcast(lookup_df)
        else find_hot_keys(df if like is None else like, keys)
    )
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    df, lookup_df = _salt(df, lookup_df, keys, hot_keys, _salt_count(df), "_salt")
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: tuple[list[int], list[int]] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides.

    Pass ``hot_keys`` to reuse existing :func:`find_hot_keys` results for the two sides.
    """
    hot_left, hot_right = hot_keys or (
        find_hot_keys(left, keys),
        find_hot_keys(right, keys),
    )
    num_salts = _salt_count(left)
    if set(hot_left) & set(hot_right):
        num_salts = math.isqrt(num_salts) + 1
    left, right = _salt(left, right, keys, hot_left, num_salts, "_left_salt")
    right, left = _salt(right, left, keys, hot_right, num_salts, "_right_salt")
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def _collect_as_literal(df: DataFrame, max_rows: int) -> Column | None:
    """Collect ``df`` as an array literal of structs, or return None if it exceeds ``max_rows``."""
    head = (
        df.limit(max_rows + 1).select(to_lossless_json(struct(*df.columns))).collect()
    )
    return (
        array_literal_from_json([row[0] for row in head], df.schema)
        if len(head) <= max_rows
        else None
    )


def fan_out(
    df: DataFrame, options_df: DataFrame, max_inline: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Cross join ``df`` with ``options_df``, a catalog table such as the class paths.

    Up to ``max_inline`` options are exploded from an array literal, with no join or shuffle.
    A larger table is hashed into blocks of about that size and joined on the block number.
    """
    if (options_literal := _collect_as_literal(options_df, max_inline)) is not None:
        return df.select("*", inline(options_literal))
    num_blocks = math.ceil(options_df.count() / max_inline)
    blocks_df = options_df.withColumn(
        "_block", pmod(F.hash(*options_df.columns), lit(num_blocks))
    )
    replicated_df = df.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return lookup_join(replicated_df, blocks_df, "_block").drop("_block")


def fan_out_sorted(
    df: DataFrame,
    options_df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    max_inline: int = SMALL_TABLE_ROWS,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Apply :func:`fan_out` and sort ascending by the ``key`` column of ``df``, then by ``order``.

    Rows are range-partitioned by ``key`` before they are exploded, so the cross product is not
    shuffled and each task sorts about ``rows_per_sort`` rows in memory. Only hot-key rows are
    exploded before the shuffle, which lets a hot key span many partitions. If ``options_df`` is
    too large to inline, this falls back to a join followed by a global sort.

    ``df`` is scanned several times, so it should be materialized.
    """
    options_literal = _collect_as_literal(options_df, max_inline)
    if options_literal is None:
        return fan_out(
            repartition_for_compute(df, *df.columns), options_df, max_inline
        ).orderBy(key, *order)
    is_hot = xxhash64(key).isin(find_hot_keys(df, [key]))
    exploded_hot_df = fan_out(
        repartition_for_compute(df.filter(is_hot), *df.columns), options_df, max_inline
    )
    combined_df = df.filter(~is_hot).unionByName(
        exploded_hot_df, allowMissingColumns=True
    )
    # Partitions get equal row counts, so size for the worst case: every row is yet to be exploded.
    min_partitions = math.ceil(combined_df.count() * options_df.count() / rows_per_sort)
    num_partitions = max(min_partitions, task_count(df.sparkSession))
    row_options = when(is_hot, array(struct(*options_df.columns))).otherwise(
        options_literal
    )
    return (
        combined_df.repartitionByRange(
            num_partitions, key, when(is_hot, struct(*order))
        )
        .select(*df.columns, inline(row_options))
        .sortWithinPartitions(key, *order)
    )


def compute_per_distinct(
    df: DataFrame,
    input_cols: Sequence[str],
    output_exprs: Mapping[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add expensive ``output_exprs``, evaluated once per distinct combination of ``input_cols``.

    Rows with a null input get null outputs. The combinations are read from ``like``, which must
    contain every one that occurs in ``df``. By default, ``df`` is materialized and used instead.
    """
    if like is None:
        df = like = materialize(df)
    inputs_df = like.select(*input_cols).filter(all_not_null(input_cols)).distinct()
    results_df = repartition_for_compute(inputs_df, *input_cols).withColumns(
        dict(output_exprs)
    )
    if not fits_broadcast(results_df):
        results_df = store_sized(results_df)
    return lookup_join(df, results_df, input_cols, "left", like).select(
        *df.columns, *output_exprs
    )
