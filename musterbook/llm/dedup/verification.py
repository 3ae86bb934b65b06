"""Verify candidate pairs against full shingle sets, avoiding all-pairs comparison within a bucket.

Most buckets contain variants of one text, so comparing each document with one leader connects them
(:func:`verify_candidate_pairs`). Documents whose buckets still span multiple groups then go through
an exact similarity join (:func:`find_cross_group_edges`), which misses no matches among them:

1. Prefix filtering. Shingles are sorted by ascending frequency. Two similar sets must share one of
   their first few shingles, their *prefix* (Bayardo, Ma and Srikant, "Scaling Up All Pairs
   Similarity Search", 2007). Documents with only boilerplate in common share none and are pruned.
2. Block comparison. The remaining documents are partitioned into cells with similar prefixes. When
   two cells share a prefix shingle, the smaller (the probe side) is compared against the larger
   (the ``host``). Each host cell and its probe documents are split into blocks, and tasks compare
   block pairs, emitting only a spanning forest of the matches. A large group is never compared
   with itself, so its cost is linear in its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from musterbook.llm import arrays
from musterbook.llm.dedup.signatures import Similarity
from musterbook.llm.dedup.union_find import union_find_roots
from musterbook.llm.frames import with_group_aggregates
from musterbook.operators.joins import skew_join, lookup_join
from musterbook.workspace import store_sized

BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 1024

_SHINGLE_BATCH_SIZE = 4096


def has_multiple_groups() -> Column:
    """Return an aggregate expression that is true if the rows span more than one ``group``."""
    return F.min("group") != F.max("group")


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (doc_id, leader) pairs that meet the similarity threshold.

    ``shingle_sets`` has the columns (doc_id, shingles).
    """
    leader_sets = shingle_sets.toDF("leader", "leader_shingles")
    pairs_with_sets = lookup_join(
        pairs.join(shingle_sets, "doc_id"), leader_sets, "leader", like=pairs
    )
    set_columns = (
        array_intersect("shingles", "leader_shingles"),
        "shingles",
        "leader_shingles",
    )
    is_similar = similarity.holds(
        *(size(column).cast("long") for column in set_columns)
    )
    return pairs_with_sets.filter(is_similar).select("doc_id", "leader")


def _find_shared_prefixes(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (doc_id, group, size, shingle, holders) for shingles in the prefixes of multiple groups.

    ``holders`` is the number of prefixes that contain the shingle.
    """
    doc_columns = ["doc_id", "group", "size"]
    occurrences = shingle_sets.withColumn("size", size("shingles").cast("long")).select(
        *doc_columns, explode("shingles").alias("shingle")
    )
    # Shingles unique to one group are treated as the rarest. They count toward the prefix length
    # but cannot produce new edges, so only the shared shingles need sorting.
    shared_shingles = with_group_aggregates(
        occurrences,
        ["shingle"],
        col("is_shared"),
        is_shared=has_multiple_groups(),
        uses=count("*"),
    )
    rarest_first = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
    min_overlap = ceil(col("size") * similarity.percent / 100)
    prefix_length = greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    prefixes = (
        shared_shingles.groupBy(*doc_columns)
        .agg(rarest_first.alias("shared"))
        .select(
            *doc_columns, explode(F.slice("shared", 1, prefix_length)).alias("shingle")
        )
    )
    return with_group_aggregates(
        store_sized(prefixes),
        ["shingle"],
        col("is_shared"),
        is_shared=has_multiple_groups(),
        holders=count("*"),
    )


def _assign_cells(prefixes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document to a cell and return (doc_id, weight, cell, is_united, load).

    A group that fills at least half a block gets a dedicated cell (``is_united``). Other documents
    are keyed by their most frequent prefix shingle. ``load`` is the total weight of the cell.
    """
    weight = greatest(F.max("size"), lit(block_shingles // BLOCK_DOCUMENTS))
    documents = prefixes.groupBy("doc_id", "group").agg(
        F.max(struct("holders", "shingle"))["shingle"].alias("home"),
        weight.alias("weight"),
    )
    is_large_group = 2 * F.sum("weight") >= block_shingles
    cell_key = when(col("is_united"), xxhash64("group")).otherwise(col("home"))
    assignments = with_group_aggregates(
        store_sized(documents), ["group"], is_united=is_large_group
    )
    assignments = store_sized(
        assignments.select("doc_id", cell_key.alias("cell"), "is_united", "weight")
    )
    return with_group_aggregates(assignments, ["cell"], load=F.sum("weight"))


def _find_cell_pairs(
    prefixes: DataFrame, cells: DataFrame, block_shingles: int
) -> DataFrame:
    """Return (cell, host), pairing each cell with the larger cells that share a prefix shingle.

    A cell that spans multiple groups and multiple blocks is also paired with itself.
    """
    cell_shingles = (
        prefixes.select("doc_id", "shingle")
        .join(cells, "doc_id")
        .drop("doc_id", "weight")
    )
    cell_shingles = store_sized(cell_shingles.distinct())
    hosts = cell_shingles.select("shingle", struct("load", "cell").alias("host"))
    sort_key = struct("load", "cell")
    is_multi_block = col("load") > block_shingles
    needs_self_join = (sort_key == col("host")) & is_multi_block & ~col("is_united")
    return (
        skew_join(cell_shingles, hosts, ["shingle"])
        .filter((sort_key < col("host")) | needs_self_join)
        .select("cell", col("host.cell").alias("host"))
        .distinct()
    )


def _assign_block_pairs(
    cells: DataFrame, cell_pairs: DataFrame, block_shingles: int
) -> DataFrame:
    """Return (doc_id, is_host, meeting), where ``meeting`` identifies a (host, probe) block pair."""
    is_host = col("is_host")
    host_docs = cells.withColumns({"host": col("cell"), "is_host": lit(True)})
    probe_docs = skew_join(cells, cell_pairs, ["cell"]).withColumn(
        "is_host", lit(False)
    )

    def count_blocks(side_filter: Column) -> Column:
        return greatest(
            ceil(F.sum(when(side_filter, col("weight"))) / block_shingles), lit(1)
        )

    docs_with_counts = with_group_aggregates(
        store_sized(
            host_docs.unionByName(probe_docs).select(
                "doc_id", "weight", "host", "is_host"
            )
        ),
        ["host"],
        blocks=array(count_blocks(is_host), count_blocks(~is_host)),
    )

    def swap_if_probe(pair: Column) -> Column:
        return when(is_host, pair).otherwise(reverse(pair))

    block_counts = swap_if_probe(col("blocks"))
    block_pair = swap_if_probe(
        array(pmod(xxhash64("doc_id"), block_counts[0]), "opposite")
    )
    replicated = docs_with_counts.withColumn(
        "opposite", explode(sequence(lit(0), block_counts[1] - 1))
    )
    return replicated.select(
        "doc_id", "is_host", array_append(block_pair, col("host")).alias("meeting")
    )


def count_intersections(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    flat_values = [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    common = np.intersect1d(*flat_values)
    sparse_matrices = []
    for sets, values in zip((left, right), flat_values):
        is_common = np.isin(values, common)
        rows = arrays.run_indices(arrays.list_lengths(sets))[is_common]
        sparse_matrices.append(
            (len(sets), rows, np.searchsorted(common, values[is_common]))
        )

    def build_incidence(
        num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (num_rows, min(_SHINGLE_BATCH_SIZE, len(common) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
        counts += (
            build_incidence(*sparse_matrices[0], start)
            @ build_incidence(*sparse_matrices[1], start).T
        ).astype(np.int64)
    return counts


def _compare_blocks(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare the host rows of a block pair with all its rows and return edges between matching groups."""
    host_rows = rows.filter(rows["is_host"])
    sizes = [
        arrays.list_lengths(side["shingles"]).astype(np.int64)
        for side in (host_rows, rows)
    ]
    overlaps = count_intersections(host_rows["shingles"], rows["shingles"])
    src, dst = np.nonzero(similarity.holds(overlaps, sizes[0][:, None], sizes[1]))
    groups = np.unique(rows["group"])
    src = np.searchsorted(groups, host_rows["group"].to_numpy())[src]
    dst = np.searchsorted(groups, rows["group"].to_numpy())[dst]
    is_cross_group = src != dst
    roots = groups[
        union_find_roots(
            len(groups), zip(src[is_cross_group].tolist(), dst[is_cross_group].tolist())
        )
    ]
    return pa.table({"group": groups, "other": roots}).filter(groups != roots)


def find_cross_group_edges(
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return (group, other) edges that connect all groups containing similar shingle sets.

    ``shingle_sets`` has the columns (doc_id, group, shingles).
    """
    prefixes = store_sized(_find_shared_prefixes(shingle_sets, similarity))
    if prefixes.isEmpty():
        return prefixes.select("group", col("group").alias("other"))
    cells = store_sized(_assign_cells(prefixes, block_shingles))
    assignments = _assign_block_pairs(
        cells,
        store_sized(_find_cell_pairs(prefixes, cells, block_shingles)),
        block_shingles,
    )
    return (
        shingle_sets.join(store_sized(assignments), "doc_id")
        .groupBy("meeting")
        .applyInArrow(
            lambda rows: _compare_blocks(rows, similarity), "group long, other long"
        )
    )
