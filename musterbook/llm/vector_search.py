"""Exact top-k inner product search that prunes candidates using segment statistics.

A vector is split into segments, each summarised by its mean and standard deviation. Over segments
of length L, the sum of L * (mean diff² + std diff²) never exceeds the squared distance of two
vectors, and it tightens as the segments get shorter (Hwang, Han and Ahn, "A Fast Nearest Neighbor
Search Algorithm by Nonlinear Embedding", 2012). Since 2 q·x = |q|² + |x|² - distance², that lower
bound on the distance gives an upper bound on the inner product. Candidates are pruned with this
bound from coarse to fine, and only the remaining ones are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size, and each Spark task
searches pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.arrays import list_lengths, run_indices, run_positions
from musterbook.operators.rows import top_n_per_group
from musterbook.workspace import task_count

SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_COMPONENTS = 1 << 20

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 512
_MAX_GATHER_COMPONENTS = 1 << 18
# Above this fraction of unpruned pairs, a dense matrix product is faster than gathering the pairs.
_DENSE_THRESHOLD = 1 / 16
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x); return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of ``length``.

    This embedding preserves norms and never overestimates distances, so the inner product of two
    embeddings is an upper bound on that of the original vectors.
    """
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _pair_products(left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the inner products of the pairs selected by ``mask``, in row-major order."""
    rows, columns = np.nonzero(mask)
    num_chunks = len(rows) * left.shape[1] // _MAX_GATHER_COMPONENTS + 1
    chunks = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate([np.einsum("ij,ij->i", left[i], right[j]) for i, j in chunks])


def prune_candidates(
    query_levels: Sequence[np.ndarray],
    candidate_levels: Sequence[np.ndarray],
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose upper bound reaches the query's threshold at every level."""
    mask = np.ones((len(thresholds), len(candidate_levels[0])), bool)
    for queries, candidates in zip(query_levels, candidate_levels):
        if np.count_nonzero(mask) > _DENSE_THRESHOLD * mask.size:
            mask &= queries @ candidates.T >= thresholds[:, None]
        else:
            bounds = _pair_products(queries, candidates, mask)
            mask[mask.copy()] = bounds >= np.repeat(thresholds, mask.sum(axis=1))
    return mask


class _VectorBlock:
    """A block of vectors, deduplicated and sorted by id, with their segment statistics."""

    def __init__(self, table: pa.Table, dim: int, segment_lengths: Sequence[int]):
        lengths = list_lengths(table["vector"])
        rows = np.zeros((len(lengths), 1 + dim), np.int64)
        rows[:, 0] = table["vec_id"].to_numpy()
        rows[run_indices(lengths), 1 + run_positions(lengths)] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        rows = np.unique(rows, axis=0)
        self.ids, first_indices = np.unique(rows[:, 0], return_index=True)
        self.vectors = rows[first_indices, 1:]
        self.largest_norm = np.linalg.norm(self.vectors, axis=1).max()
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _growing_slices(count: int, initial_size: int) -> Iterator[slice]:
    """Yield slices of increasing size, so that small early batches set a pruning threshold."""
    start = 0
    while start < count:
        stop = start + min(max(start, initial_size), _CANDIDATE_BATCH_SIZE)
        yield slice(start, stop)
        start = stop


def _find_top_k(
    queries: _VectorBlock,
    query_slice: slice,
    candidates: _VectorBlock,
    k: int,
    skip_own: bool,
) -> pa.Table:
    query_ids = queries.ids[query_slice]
    query_indices = np.repeat(np.arange(len(query_ids)), k)
    scores = np.full(len(query_indices), _NO_SCORE)
    match_ids = np.zeros(len(query_indices), np.int64)
    tolerance = 1e-9 * queries.largest_norm * candidates.largest_norm
    for candidate_slice in _growing_slices(len(candidates.ids), 2 * k):
        # Candidates are scanned in id order and ties go to the smaller id, so a new candidate must
        # exceed the k-th score by at least 1.
        mask = prune_candidates(
            [level[query_slice] for level in queries.levels],
            [level[candidate_slice] for level in candidates.levels],
            scores[k - 1 :: k] + 1 - tolerance,
        )
        if skip_own:
            mask &= query_ids[:, None] != candidates.ids[candidate_slice]
        rows, columns = np.nonzero(mask)
        exact_scores = _pair_products(
            queries.vectors[query_slice], candidates.vectors[candidate_slice], mask
        )
        is_better = exact_scores > scores[k - 1 :: k][rows]
        rows = np.concatenate([query_indices, rows[is_better]])
        scores = np.concatenate([scores, exact_scores[is_better]])
        match_ids = np.concatenate(
            [match_ids, candidates.ids[candidate_slice][columns[is_better]]]
        )
        top_indices = np.lexsort((-scores, rows))[run_positions(np.bincount(rows)) < k]
        scores = scores[top_indices]
        match_ids = match_ids[top_indices]
    results = pa.table(
        {"query_id": query_ids[query_indices], "vec_id": match_ids, "score": scores}
    )
    return results.filter(scores != _NO_SCORE)


def _search_blocks(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    skip_own: bool,
    segment_lengths: Sequence[int],
) -> pa.Table:
    tables = (query_rows, candidate_rows)
    if not all(table.num_rows for table in tables):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    dim = max(list_lengths(table["vector"]).max(initial=1) for table in tables)
    queries, candidates = (
        _VectorBlock(table, dim, segment_lengths) for table in tables
    )
    if queries.largest_norm * candidates.largest_norm > 0.999 * 2**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    return pa.concat_tables(
        _find_top_k(
            queries, slice(start, start + _QUERY_BATCH_SIZE), candidates, k, skip_own
        )
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _block_count(vectors: DataFrame, block_components: int) -> int:
    num_components = vectors.select(F.sum(size("vector") + 1)).first()[0]
    return math.ceil((num_components or 1) / block_components)


def _replicate_to_block_pairs(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block and replicate it once per block of the other input."""
    return vectors.select(
        "*",
        pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_col),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's exact top ``k`` inner products as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and an integer array ``vector`` (see :func:`quantize`); other
    columns are ignored. Ties go to the smaller id, and ``skip_own`` excludes the candidate with
    the query's id. Rows with a null id, vector or component are dropped. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. A query with
    fewer than ``k`` candidates returns all of them, so empty input produces an empty result. Vectors
    whose products might overflow 64 bits raise an error rather than produce a wrong score.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _block_count(queries, block_components)
    candidate_blocks = max(
        _block_count(candidates, block_components),
        task_count(queries.sparkSession) // query_blocks,
    )

    def search_block_pair(query_rows, candidate_rows):
        return _search_blocks(query_rows, candidate_rows, k, skip_own, segment_lengths)

    keys = ["query_block", "candidate_block"]
    blocked_queries = _replicate_to_block_pairs(
        queries, keys[0], query_blocks, keys[1], candidate_blocks
    )
    blocked_candidates = _replicate_to_block_pairs(
        candidates, keys[1], candidate_blocks, keys[0], query_blocks
    )
    local_top_k = (
        blocked_queries.groupBy(*keys)
        .cogroup(blocked_candidates.groupBy(*keys))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    top_k = top_n_per_group(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
