"""Distributed union-find for edge lists too large for a single task.

Each task runs union-find on a bounded partition of the edges. A node that appears in multiple
partitions takes the root with the lowest hash, and edges between different roots carry over to the
next pass. The hash is reseeded on each pass, so even a long chain shrinks by a constant factor
every time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, pmod

from musterbook.llm.arrays import splitmix64
from musterbook.operators.joins import lookup_join
from musterbook.workspace import store_sized

EDGES_PER_TASK = 200_000


def union_find_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return the smallest node in the connected component of each node, 0 to ``num_nodes - 1``."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for u, v in edges:
        u, v = find(u), find(v)
        parent[max(u, v)] = min(u, v)
    return np.fromiter(map(find, range(num_nodes)), np.int64, num_nodes)


def _compute_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Run one union-find pass and return (node, root)."""

    def find_partition_roots(batches):
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays).ravel()
            hashes = splitmix64(endpoints.view(np.uint64) + np.uint64(seed)).view(
                np.int64
            )
            node_hashes, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = union_find_roots(
                len(first_indices), local_ids.reshape(-1, 2).tolist()
            )
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "merit": node_hashes[roots]}
            )

    partitioned_edges = edges.repartitionById(
        num_partitions, pmod(F.hash("a", "b"), lit(num_partitions))
    )
    local_roots = partitioned_edges.mapInArrow(
        find_partition_roots, "node long, root long, merit long"
    )
    return local_roots.groupBy("node").agg(min_by("root", "merit").alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    edges_with_roots = lookup_join(edges, roots.toDF("a", "root_a"), "a")
    edges_with_roots = lookup_join(
        edges_with_roots, roots.toDF("b", "root_b"), "b", like=edges
    )
    endpoints = [
        least("root_a", "root_b").alias("a"),
        greatest("root_a", "root_b").alias("b"),
    ]
    return (
        edges_with_roots.filter(col("root_a") != col("root_b"))
        .select(*endpoints)
        .distinct()
    )


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for every endpoint of ``edges``, given as two columns of non-null 64-bit ids.

    Nodes in the same connected component share a root. Which node is the root is unspecified.
    """
    edges = store_sized(edges.toDF("a", "b"))
    roots_by_pass = []
    while (num_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        roots_by_pass.append(
            store_sized(_compute_roots(edges, num_partitions, len(roots_by_pass)))
        )
        edges = store_sized(_contract_edges(edges, roots_by_pass[-1]))
    roots = store_sized(_compute_roots(edges, 1, len(roots_by_pass)))
    for pass_roots in reversed(roots_by_pass):
        resolved = lookup_join(pass_roots, roots.toDF("root", "final"), "root", "left")
        roots = store_sized(
            resolved.select("node", coalesce("final", "root").alias("root"))
        )
    return roots
