"""Test source targets, min-cost max-flow against exhaustive search, and document sampling."""

import random
from collections import Counter
from itertools import cycle, product

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from musterbook.llm import mixing, queries
from musterbook.llm.mixing import (
    compute_capped_targets,
    min_cost_max_flow,
    mix_sources,
    apply_mix,
)
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column,
    add_conflicting_columns,
    split_words,
)
from tests.support import largest_partition_share, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 9, "c": 90, "d": 0, None: 50}
    targets = compute_capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 4}, 100, 3)
    assert targets == {"a": 3, "b": 27, "c": 70, "d": 0, None: 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_exhaustive_search(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    capacities = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def score_allocation(allocation: tuple) -> tuple:
        inflow, cost = Counter(), 0
        for pattern, amounts in zip(patterns, allocation):
            inflow.update(dict(zip(pattern, amounts)))
            cost += sum(unit // capacities[pattern] for unit in range(sum(amounts)))
        return inflow <= Counter(quotas), inflow.total(), -cost

    candidates = [
        [
            amounts
            for amounts in product(range(7), repeat=len(p))
            if sum(amounts) <= 2 * capacities[p]
        ]
        for p in patterns
    ]
    flow = min_cost_max_flow(capacities, quotas, max_repeats=2, steps_per_pass=1)
    actual = tuple(tuple(flow[pattern].values()) for pattern in patterns)
    assert all(amounts in allowed for amounts, allowed in zip(actual, candidates))
    assert score_allocation(actual) == max(map(score_allocation, product(*candidates)))


@hypothesis.given(st.lists(st.integers(1, 500), max_size=12), st.integers(0, 3000))
def test_subset_sum_cannot_be_improved_by_a_single_swap(sizes, target_sum):
    sizes = np.array(sizes, np.int64)
    selected = mixing.approximate_subset_sum(sizes, target_sum)
    residual = target_sum - sizes[selected].sum()
    for removed, added in product([0, *sizes[selected]], [0, *sizes[~selected]]):
        assert abs(residual + removed - added) >= abs(residual)


def test_long_documents_do_not_overshoot_source_target(spark):
    documents_df = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id % 10) AS source"
    )
    size = when(col("doc_id") < 20, 3000).otherwise(1 + col("doc_id") % 37)
    mix_df = mix_sources(
        documents_df, mixing.round_robin_weights(1), total=25_000, size=size
    )
    source_totals = (
        mix_df.groupBy(col("doc_id") % 10).agg(F.sum("taken").alias("words")).collect()
    )
    assert [row.words for row in source_totals] == [2500] * 10


def test_shared_documents_are_assigned_to_source_without_exclusive_documents(spark):
    rows = [(n, ["web", "code", "web"] if n < 100 else ["web"]) for n in range(400)]
    documents_df = create_small_df(spark, rows, "doc_id long, tags array<string>")
    mix_rows = mix_sources(
        documents_df, {"code": 1, "web": 1}, sources="tags", size=lit(10)
    ).collect()
    assignment_counts = Counter((row.doc_id < 100, *row.credited) for row in mix_rows)
    assert assignment_counts == {
        (True, "code", "code"): 100,
        (False, "web"): 200,
        (False,): 100,
    }


def test_single_pattern_is_split_across_its_sources(spark):
    documents_df = spark.range(90).toDF("doc_id").withColumn("source", lit(["a", "b"]))
    mix_rows = mix_sources(documents_df, {"a": 2, "b": 1}, size=lit(1)).collect()
    assert Counter(tuple(row.credited) for row in mix_rows) == {("a",): 60, ("b",): 30}


def test_mix_avoids_partition_skew_and_is_deterministic_per_seed(spark):
    source = when(col("id") % 10 > 0, "hot").otherwise("rare").alias("source")
    documents_df = spark.range(20_000).select(col("id").alias("doc_id"), source)

    def run_mix(df, seed: int):
        weights = {"hot": 3, "rare": 1}
        size = col("doc_id") % 7
        return mix_sources(df, weights, size=size, seed=seed).select("doc_id", "taken")

    baseline_df = run_mix(documents_df, 1)
    assert largest_partition_share(baseline_df) < 0.25
    assert (
        rows_of(run_mix(documents_df.repartition(3), 1))
        == rows_of(baseline_df)
        != rows_of(run_mix(documents_df, 2))
    )


def test_edge_case_rows_have_correct_sizes_and_copy_counts(spark):
    rows = [
        (n, text, [None, "", 'q"é'][n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[7], (None, "no id", "small")]
    documents_df = add_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), "size", "copies", "row", "key"
    )
    mix_df = mix_sources(documents_df, mixing.round_robin_weights(5, 2, 1))
    mix_rows = mix_df.collect()
    assert Counter(row[:2] for row in mix_rows) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in mix_rows
    )
    sampled_df = apply_mix(documents_df, mix_df)
    assert sampled_df.dtypes == documents_df.dtypes
    expected = Counter(row.doc_id for row in mix_rows for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in sampled_df.collect()) == expected
        and expected[None]
    )
    assert mix_sources(documents_df.limit(0), {}).isEmpty()


def test_rejects_too_many_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(
            create_small_df(spark, [(1, "a", "x"), (2, "b", "y")], DOCUMENTS_SCHEMA), {}
        )


def test_query_is_within_half_a_document_of_each_target(spark, medium_data):
    sizes = Counter()
    for source, text in zip(
        *(read_column(medium_data, "documents", n) for n in ("source", "text"))
    ):
        sizes[source] += len(split_words(text))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = compute_capped_targets(sizes, weights, sizes.total(), 3)
    mix_rows = queries.source_mix(spark, medium_data).collect()
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.002 * target
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
