"""Tests for top-k vector search and its pruning bounds, checked against brute force."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from musterbook.llm import queries, queries_sql, vector_search
from musterbook.llm.vector_search import (
    quantize,
    segment_statistics,
    top_inner_products,
)
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, physical_plan, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_neighbors(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def test_lower_bounds_tighten_monotonically_to_exact_distance():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 500, 37))
    distances = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (*vector_search.SEGMENT_LENGTHS, 1)
    ]
    assert (np.diff(distances, axis=0) > -1e-6).all()
    assert distances[-1] == pytest.approx(((left - right) ** 2).sum(axis=1))


def test_pruning_drops_most_candidates_and_retains_top_k():
    vectors = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    scores = vectors[:50] @ vectors[50:].T
    thresholds = np.sort(scores, axis=1)[:, -5]
    levels = [
        segment_statistics(vectors, length) for length in vector_search.SEGMENT_LENGTHS
    ]
    candidate_mask = vector_search.prune_candidates(
        [v[:50] for v in levels], [v[50:] for v in levels], thresholds
    )
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.35
    )


@pytest.mark.parametrize(
    "spread, block_components", [(2, 700), (300, 10**6), (10**8, 3000)]
)
def test_search_is_exact_with_ties_and_many_duplicates(spark, spread, block_components):
    rng = np.random.default_rng(2)
    samples = rng.integers(-spread, spread, (900, 13)) + rng.integers(
        -spread, spread, (900, 1)
    )
    samples[rng.random(900) < 1 / 3] = samples[0]
    vectors = dict(zip(range(-450, 450), samples.tolist()))
    vectors_df = create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    neighbors_df = top_inner_products(
        vectors_df.filter("vec_id % 6 = 0"),
        vectors_df,
        block_components=block_components,
    )
    assert rows_of(neighbors_df) == brute_force_neighbors(
        vectors, [*range(-450, 450, 6)], 5
    )


def test_handles_duplicate_null_and_empty_inputs(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    vectors_df = add_conflicting_columns(
        create_small_df(spark, [*rows, (None, [7, 7])], VECTORS_SCHEMA), "score", "rank"
    )
    expected = brute_force_neighbors({1: [1, 2], 2: [3], 3: []}, [1, 2, 3], 5)
    assert rows_of(top_inner_products(vectors_df, vectors_df)) == expected
    assert rows_of(top_inner_products(vectors_df, vectors_df, 1, skip_own=False))[
        0
    ] == (1, 1, 1, 5)
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()


def test_raises_when_score_overflows_int64(spark):
    vectors_df = create_small_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    float_vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [],
    ]
    vectors_df = create_small_df(
        spark, enumerate(float_vectors), "n int, x array<float>"
    )
    quantized = rows_of(vectors_df.select("n", quantize(col("x"))))
    assert [vector for _, vector in quantized] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_query_matches_reference_sql(spark, small_data):
    result_df = queries.nearest_embeddings(spark, small_data)
    assert_matches_sql(result_df, small_data, queries_sql.NEAREST_EMBEDDINGS)
    assert "Join" not in physical_plan(result_df)
