"""K-nearest-neighbor search in a low-dimensional numeric space.

A k-d tree fitted to a sample partitions the space into cells with similar point counts. Each point
searches its own cell to get a search radius, then probes the nearest few cells within that radius.
The global tree shared by all tasks has a depth limit, so its cells grow large on very large
inputs; each task then builds a local tree within its cell and probes those leaves in the same way.
Items with identical coordinates share one query, so duplicate points add no search cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from musterbook.operators.joins import lookup_join
from musterbook.operators.rows import top_n_per_group
from musterbook.workspace import (
    materialize,
    register_pickle_by_value,
    repartition_for_compute,
)

CELL_POINTS = 2048
PROBES = 8
SHARED_DEPTH = 15
SAMPLE_PER_CELL = 32
_QUERIES_AT_ONCE = 256
_PROBES_AT_ONCE = 16_384

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class _KDTree:
    """A complete binary tree of axis-aligned splits; node n has children 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> _KDTree:
        axes = np.zeros(2**depth, int)
        cuts = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values, counts = np.unique(points[:, axes[node]], return_counts=True)
                median_idx = np.abs(counts.cumsum() - len(points) / 2).argmin()
                cuts[node] = values[median_idx : median_idx + 2].mean()
            is_right = points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axes, cuts)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.ones(len(points), int)
        point_idx = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[point_idx, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def nearest(
        self, points: np.ndarray, squared_radii: np.ndarray, probes: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the leaves within each point's radius.

        At each level, only the ``probes`` nodes nearest to a point are traversed.
        """
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), int)
        squared_gaps = np.zeros_like(points)
        for _ in range(self.depth):
            offsets = points[point_idx, self.axes[nodes]] - self.cuts[nodes]
            far_gaps = squared_gaps.copy()
            far_gaps[np.arange(len(nodes)), self.axes[nodes]] = offsets**2
            crosses_split = far_gaps.sum(axis=1) <= squared_radii[point_idx]
            near_children = 2 * nodes + (offsets > 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            squared_gaps = np.concatenate([squared_gaps, far_gaps[crosses_split]])
            if probes:
                top_k = _top_k_per_group(point_idx, squared_gaps.sum(axis=1), probes)
                point_idx = point_idx[top_k]
                nodes = nodes[top_k]
                squared_gaps = squared_gaps[top_k]
        return point_idx, nodes


def _top_k_per_group(group_ids: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest costs in each group, sorted by group and cost."""
    order = np.lexsort((costs, group_ids))
    ranks = np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
    return order[ranks < k]


def _tree_depth(num_points: int, cell_points: int) -> int:
    return (max(1, math.ceil(num_points / cell_points)) - 1).bit_length()


def _to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float, ndmin=2)


def _brute_force_knn(
    query_points: np.ndarray, ref_points: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest reference points, breaking ties by index."""
    k = min(k, len(ref_points))
    # Squared distances between integer points are integers, so a fractional term can break ties.
    bias = (ref_points**2).sum(axis=1) + np.arange(len(ref_points)) / len(ref_points)
    return np.concatenate(
        [
            np.argpartition(bias - 2 * batch @ ref_points.T, k - 1, axis=1)[
                :, :k
            ].copy()
            for batch in np.array_split(
                query_points, math.ceil(len(query_points) / _QUERIES_AT_ONCE)
            )
        ]
    )


def _search_neighbors(
    query_pdf: pd.DataFrame,
    ref_pdf: pd.DataFrame,
    k: int,
    probes: int | None,
    cell_points: int,
) -> pd.DataFrame:
    """Return (item, neighbor, squared) for each query's ``k`` nearest reference points.

    Ties are broken by item name. The result is indexed by the query's position in ``query_pdf``.
    """
    ref_pdf = ref_pdf.sort_values("item")
    query_points = _to_matrix(query_pdf["point"])
    ref_points = _to_matrix(ref_pdf["point"])
    local_tree = _KDTree.fit(ref_points, _tree_depth(len(ref_points), 2 * cell_points))
    refs_by_leaf = pd.Series(local_tree.home(ref_points)).pipe(
        lambda leaves: leaves.groupby(leaves).indices
    )
    results = []
    for batch in np.array_split(
        np.arange(len(query_points)), math.ceil(len(query_points) / _PROBES_AT_ONCE)
    ):
        point_idx, leaves = local_tree.nearest(
            query_points[batch], np.full(len(batch), np.inf), probes
        )
        pairs = [np.zeros((2, 0), int)]
        for leaf, leaf_queries in pd.Series(batch[point_idx]).groupby(leaves):
            if leaf in refs_by_leaf:
                nearest = _brute_force_knn(
                    query_points[leaf_queries], ref_points[refs_by_leaf[leaf]], k
                )
                pairs.append(
                    [
                        leaf_queries.repeat(nearest.shape[1]),
                        refs_by_leaf[leaf][nearest.ravel()],
                    ]
                )
        query_idx, neighbor_idx = np.hstack(pairs)
        squared_distances = (
            (query_points[query_idx] - ref_points[neighbor_idx]) ** 2
        ).sum(axis=1)
        top_k = _top_k_per_group(
            query_idx, squared_distances + neighbor_idx / len(ref_points), k
        )
        columns = {
            "item": query_pdf["item"].to_numpy()[query_idx[top_k]],
            "neighbor": ref_pdf["item"].to_numpy()[neighbor_idx[top_k]],
            "squared": squared_distances[top_k],
        }
        results.append(pd.DataFrame(columns, query_idx[top_k]))
    return pd.concat(results)


def _find_candidates(
    ref_df: DataFrame, k: int, reach: float, probes: int | None, cell_points: int
) -> DataFrame:
    """Return candidates for the ``k`` nearest neighbors of the first item at each point."""
    num_points = ref_df.count()
    depth = min(_tree_depth(num_points, cell_points), SHARED_DEPTH)
    sample_size = SAMPLE_PER_CELL * 2**depth
    sample_df = ref_df.sample(min(1.0, sample_size / max(num_points, 1)), seed=0)
    sampled_points = (
        sample_df.select("point").limit(2 * sample_size).toArrow()["point"].to_pandas()
    )
    global_tree = _KDTree.fit(_to_matrix(sampled_points), depth)

    @pandas_udf("long")
    def assign_cell(points: pd.Series) -> pd.Series:
        return pd.Series(global_tree.home(_to_matrix(points)))

    def search_local_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return the neighbors found in this cell, plus probe requests for other cells."""
        query_pdf = cell_pdf[cell_pdf["place"] == 1]
        if query_pdf.empty:
            return pd.DataFrame()
        matches = _search_neighbors(query_pdf, cell_pdf, k, probes, cell_points)
        match_stats = (
            matches["squared"]
            .groupby(level=0)
            .agg(["max", "size"])
            .reindex(range(len(query_pdf)))
        )
        squared_radii = np.where(match_stats["size"] == k, match_stats["max"], np.inf)
        query_idx, leaves = global_tree.nearest(
            _to_matrix(query_pdf["point"]), squared_radii * reach**2, probes
        )
        probe_pdf = (
            query_pdf[["item", "point"]]
            .iloc[query_idx]
            .assign(cell=leaves, squared=squared_radii[query_idx])
        )
        probe_pdf = probe_pdf[leaves != cell_pdf["cell"].iloc[0]].assign(neighbor=None)
        return pd.concat(
            [matches.assign(cell=-1, point=None), probe_pdf], ignore_index=True
        )

    def search_probed_cell(
        probe_pdf: pd.DataFrame, cell_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probe_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        matches = _search_neighbors(probe_pdf, cell_pdf, k, probes, cell_points)
        return matches[
            matches["squared"].to_numpy()
            <= probe_pdf["squared"].to_numpy()[matches.index]
        ]

    dtypes = dict(ref_df.dtypes)
    match_schema = f"item {dtypes['item']}, neighbor {dtypes['item']}, squared double"
    partitioned_df = repartition_for_compute(
        ref_df.withColumn("cell", assign_cell("point")), "cell"
    )
    local_results_df = materialize(
        partitioned_df.groupBy("cell").applyInPandas(
            search_local_cell, f"{match_schema}, cell long, point {dtypes['point']}"
        )
    )
    is_probe = col("neighbor").isNull()
    probe_results_df = (
        repartition_for_compute(local_results_df.where(is_probe), "cell")
        .groupBy("cell")
        .cogroup(partitioned_df.groupBy("cell"))
        .applyInPandas(search_probed_cell, match_schema)
    )
    return (
        local_results_df.where(~is_probe)
        .select(*probe_results_df.columns)
        .unionByName(probe_results_df)
    )


def nearest_neighbors(
    items_df: DataFrame,
    name: str,
    coordinate_cols: list[str],
    k: int,
    reach: float = 1.0,
    probes: int | None = PROBES,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbors by Euclidean distance, excluding the item itself.

    Returns the columns ``name``, place (the neighbor's rank), neighbor and distance.

    The ``name`` column must be unique and the coordinates must be non-null integers. Each point
    searches at most ``probes`` cells, which keeps the cost per point constant as the data grows
    but may miss a few neighbors. Without that limit the result is exact, with ties broken by name.
    A ``reach`` below 1 probes only cells within that fraction of the search radius; on its own,
    this keeps each distance within 1 / reach times the true distance for that rank.
    """
    points_df = materialize(
        items_df.select(name, array(*coordinate_cols)).toDF("item", "point")
    )
    # Keep one extra neighbor, since an item may appear in its own results.
    k_with_self = k + 1
    ref_df = materialize(top_n_per_group(points_df, ["point"], ["item"], k_with_self))
    candidates_df = _find_candidates(ref_df, k_with_self, reach, probes, cell_points)
    nearest_df = (
        top_n_per_group(candidates_df, ["item"], ["squared", "neighbor"], k_with_self)
        .groupBy("item")
        .agg(sort_array(collect_list(struct("squared", "neighbor"))).alias("nearest"))
        .join(ref_df.where(col("place") == 1), "item")
        .select("point", "nearest")
    )
    neighbors = F.slice(
        F.filter("nearest", lambda entry: entry.neighbor != col("item")), 1, k
    )
    return (
        lookup_join(points_df, nearest_df, "point")
        .select("item", posexplode(neighbors).alias("index", "near"))
        .select(
            col("item").alias(name),
            (col("index") + 1).alias("place"),
            "near.neighbor",
            sqrt("near.squared").alias("distance"),
        )
    )
