"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-hash node in its neighbourhood. Reseeding the
hash each time shrinks even a long chain by a constant factor, so the expected iteration count is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from musterbook.operators.joins import lookup_join
from musterbook.operators.rows import create_small_df
from musterbook.workspace import materialize, store_sized

# At or below this many edges, finish on the driver: more distributed iterations are not worthwhile.
SMALL_GRAPH_EDGES = 500


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node it merges into."""
    endpoints = [
        struct(xxhash64(lit(seed), col), F.col(col).alias("node")) for col in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    remapped = lookup_join(edges, merge_targets.toDF("a", "new_a"), "a")
    remapped = lookup_join(remapped, merge_targets.toDF("b", "new_b"), "b", like=edges)
    return _normalize_edges(remapped, "new_a", "new_b")


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        least(src_col, dst_col).alias("a"),
        greatest(src_col, dst_col).alias("b"),
    ]
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _label_small_graph(edges: Iterable[tuple[Hashable, Hashable]]) -> list[tuple]:
    component_by_node: dict[Hashable, list] = {}
    for src, dst in edges:
        components = (
            component_by_node.setdefault(src, [src]),
            component_by_node.setdefault(dst, [dst]),
        )
        smaller, larger = sorted(components, key=len)
        if smaller is not larger:
            larger.extend(smaller)
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [(node, members[0]) for node, members in component_by_node.items()]


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    max_local_edges: int = SMALL_GRAPH_EDGES,
) -> DataFrame:
    """Return (node, component) for every node with an edge to another node, ignoring direction.

    Each component is identified by one of its nodes; which one is unspecified.
    """
    remaining = materialize(_normalize_edges(edges, src_col, dst_col))
    merge_history: list[DataFrame] = []
    while len(local_edges := remaining.take(max_local_edges + 1)) > max_local_edges:
        merge_history.append(
            store_sized(_find_merge_targets(remaining, seed=len(merge_history)))
        )
        remaining = materialize(_contract_edges(remaining, merge_history[-1]))

    labels = create_small_df(
        edges.sparkSession, _label_small_graph(local_edges), remaining.schema
    )
    for merge_targets in reversed(merge_history):
        joined = lookup_join(
            merge_targets, labels.toDF("component", "final"), "component", "left"
        )
        final_label = coalesce("final", "component").alias("final")
        labels = store_sized(joined.select("node", final_label))
    return labels.toDF("node", "component")
