"""Compute the Pareto front (skyline) of each group."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from musterbook.operators.joins import lookup_join, materialize_if_small
from musterbook.workspace import materialize, register_pickle_by_value

MAX_POINTS_PER_BLOCK = 20_000
_COMPARISON_BATCH_SIZE = 64
# Keep pruning only while each pass retains at most this fraction of the largest group's blocks.
_MAX_RETAINED_FRACTION = 0.75

register_pickle_by_value(__name__)


def _filter_non_dominated(
    points: pd.DataFrame, competitors: pd.DataFrame, measures: list[str]
) -> pd.DataFrame:
    """Return the points that are not dominated by any competitor.

    Competitors with the highest measure sums are compared first, to prune both inputs early.
    """

    def is_dominated(values: np.ndarray, others: np.ndarray) -> np.ndarray:
        all_ge = (others[None] >= values[:, None]).all(axis=2)
        return (all_ge & (others[None] > values[:, None]).any(axis=2)).any(axis=1)

    values = points[measures].to_numpy()
    pending = competitors[measures].to_numpy()
    pending = pending[np.argsort(-pending.sum(axis=1, dtype=float))]
    candidate_idx = np.arange(len(values))
    while len(pending) and len(candidate_idx):
        batch = pending[:_COMPARISON_BATCH_SIZE]
        pending = pending[_COMPARISON_BATCH_SIZE:]
        candidate_idx = candidate_idx[~is_dominated(values[candidate_idx], batch)]
        pending = pending[~is_dominated(pending, batch)]
    return points.iloc[candidate_idx]


def prune_dominated_points(
    points: DataFrame, group_col: str, measures: list[str], block_points: int
) -> DataFrame:
    """Repeatedly hash points into blocks and drop those dominated within their block.

    Stops when every group fits in one block or the largest group no longer shrinks enough. Each
    pass is linear in the remaining points. Returns a superset of the Pareto front, with each
    group's block count in ``blocks``.
    """

    def prune_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return _filter_non_dominated(block_pdf, block_pdf, measures)[
            [group_col, *measures]
        ]

    prev_max_blocks = math.inf
    for seed in itertools.count():
        num_blocks = ceil(count("*") / block_points).alias("blocks")
        block_counts = materialize_if_small(points.groupBy(group_col).agg(num_blocks))
        candidates = lookup_join(points, block_counts, group_col).select(
            group_col, *measures, "blocks"
        )
        max_blocks = block_counts.select(F.max("blocks")).first()[0] or 0
        if max_blocks <= 1 or max_blocks > _MAX_RETAINED_FRACTION * prev_max_blocks:
            return candidates
        block_id = pmod(xxhash64(lit(seed), *measures), col("blocks"))
        grouped = candidates.withColumn("block", block_id).groupBy(group_col, "block")
        points = materialize(grouped.applyInPandas(prune_block, points.schema))
        prev_max_blocks = max_blocks


def pareto_front(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    block_points: int = MAX_POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row is dominated if another row in its group is at least as high in all ``measures`` and
    higher in one. The group and measure columns must not be null.

    Rows are reduced to distinct points and pruned within each batch, then
    :func:`prune_dominated_points` removes most of the remaining dominated points. The rest are
    compared in pairs of blocks of about ``block_points`` points, so no task has to hold a whole
    group even if nearly all of it lies on the front.
    """
    df, measures = materialize(df), list(measures)
    point_cols = [group_col, *measures]
    *leading_measures, last_measure = measures
    points = df.groupBy(group_col, *leading_measures).agg(
        F.max(last_measure).alias(last_measure)
    )

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group_pdf in batch.groupby(group_col, sort=False):
                yield _filter_non_dominated(group_pdf, group_pdf, measures)

    def compare_blocks(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        return _filter_non_dominated(left_pdf, right_pdf, measures)[
            [*point_cols, "blocks"]
        ]

    local_fronts = materialize(
        points.sortWithinPartitions(group_col).mapInPandas(prune_batches, points.schema)
    )
    candidates = prune_dominated_points(local_fronts, group_col, measures, block_points)
    block_id = pmod(xxhash64(*measures), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    cogroup_keys = [group_col, "own_block", "rival_block"]
    left_df = candidates.select(
        "*", block_id.alias("own_block"), all_block_ids.alias("rival_block")
    )
    right_df = candidates.select(
        "*", all_block_ids.alias("own_block"), block_id.alias("rival_block")
    )
    front = (
        left_df.groupBy(*cogroup_keys)
        .cogroup(right_df.toDF(*right_df.columns).groupBy(*cogroup_keys))
        .applyInPandas(compare_blocks, candidates.schema)
        .groupBy(*point_cols, "blocks")
        .count()
        .where(col("count") == col("blocks"))
    )
    return lookup_join(df, front.select(*point_cols), point_cols, "left_semi").select(
        *df.columns
    )
