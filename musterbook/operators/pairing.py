"""Pair the k-th row of one cohort with the k-th row of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    first,
    struct,
    when,
)

from musterbook.operators.rows import unpivot
from musterbook.workspace import task_count

EDITION = "edition"
STRETCH = "stretch"
# A stretch is a bucket of consecutive ranks. Each holds rows of both cohorts, so use two per task.
STRETCHES_PER_TASK = 2
MAX_STRETCH_RANKS = 125_000


def explode_editions(
    ranked_df: DataFrame, editions: Sequence[str], rank: str, max_rank: int
) -> DataFrame:
    """Explode each row into one per ``edition`` whose ``<edition>_<rank>`` is at most ``max_rank``.

    The result is partitioned by ``stretch``, a bucket of consecutive ranks, so a grouping that
    includes it needs no shuffle. Editions are unpivoted after repartitioning, so a row whose ranks
    fall in the same bucket is shuffled only once.
    """
    rank_cols = {edition: f"{edition}_{rank}" for edition in editions}
    target_buckets = STRETCHES_PER_TASK * task_count(ranked_df.sparkSession)
    bucket_size = min(max_rank // target_buckets + 1, MAX_STRETCH_RANKS)

    def rank_bucket(name: str) -> Column:
        return when(col(name) <= max_rank, expr(f"int(({name} - 1) div {bucket_size})"))

    buckets = array_distinct(array(*map(rank_bucket, rank_cols.values())))
    partitioned_df = (
        ranked_df.withColumn(STRETCH, explode(buckets))
        .filter(col(STRETCH).isNotNull())
        .repartitionById(max_rank // bucket_size + 1, STRETCH)
    )
    id_cols = [
        name for name in partitioned_df.columns if name not in rank_cols.values()
    ]
    values_by_edition = {
        edition: {rank: col(name)} for edition, name in rank_cols.items()
    }
    return unpivot(partitioned_df, id_cols, EDITION, values_by_edition).filter(
        rank_bucket(rank) == col(STRETCH)
    )


def join_cohorts_by_rank(
    ranked_df: DataFrame,
    position_cols: Sequence[str],
    cohort: str,
    left: str,
    right: str,
    columns: Sequence[str],
    left_size: int | None = None,
) -> DataFrame:
    """Left join the rows of cohort ``left`` to the rows of cohort ``right`` with the same rank.

    ``position_cols`` lists any columns that partition the ranking, followed by the rank column.
    The result has those columns and two structs of ``columns``, named after the cohorts. The right
    struct is null where there is no match, and unmatched rows of ``right`` are dropped.

    For a single ranking, pass the row count of ``left`` as ``left_size`` to sort the result by rank
    in the same shuffle as the join. Ranks are dense, so equal-sized buckets need no sampling.
    """

    def cohort_struct(side: str) -> Column:
        return first(when(col(cohort) == side, struct(*columns)), True).alias(side)

    def pair_by_rank(df: DataFrame, *keys: str) -> DataFrame:
        paired_df = df.groupBy(*keys, *position_cols).agg(
            cohort_struct(left), cohort_struct(right)
        )
        return paired_df.filter(col(left).isNotNull()).drop(*keys)

    if left_size is None:
        return pair_by_rank(ranked_df)
    (rank,), num_partitions = position_cols, task_count(ranked_df.sparkSession)
    bucket = expr(f"int(({rank} - 1) div {left_size // num_partitions + 1})")
    bucketed_df = ranked_df.filter(col(rank) <= left_size).withColumn(
        "_stretch", bucket
    )
    return pair_by_rank(
        bucketed_df.repartitionById(num_partitions, "_stretch"), "_stretch"
    ).sortWithinPartitions(rank)
