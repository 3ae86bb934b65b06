"""Range-partitioned windows match native windows without sending a whole group to one task."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from musterbook.operators import ordering
from musterbook.operators.pairing import join_cohorts_by_rank
from musterbook.operators.rows import first_per_key, last_per_key, create_small_df
from musterbook.session import temporary_settings
from tests.made_up import EDGE_CASE_NAMES
from tests.support import NO_BROADCAST, largest_partition_share, physical_plan, rows_of


@pytest.fixture(scope="module")
def scores(spark):
    """Skewed data: one large group and many small ones, with nulls and many ties."""
    rng = random.Random(3)
    teams = [*["large"] * 40, None, *EDGE_CASE_NAMES]
    rows = [
        (
            row_id,
            rng.choice(teams),
            rng.choice([None, *EDGE_CASE_NAMES]),
            rng.choice([7, row_id % 50]),
        )
        for row_id in range(3000)
    ]
    return create_small_df(spark, rows, "id int, team string, name string, score int")


@pytest.mark.parametrize("groups", [["team"], []])
@pytest.mark.parametrize("cuts_from", ["true", "id < 20", "false"])
def test_range_partitioned_window_matches_native_window_for_any_boundaries(
    scores, groups, cuts_from
):
    order_by = ["name", -col("score"), "id"]
    actual_df = ordering.RangePartitionedWindow(
        scores.filter(cuts_from), groups, order_by
    ).compute(
        scores.repartition(5),
        number=ordering.row_number(),
        total=ordering.running_sum("score"),
        before=ordering.lag_struct("name", "id"),
        after=ordering.lead_struct("name"),
    )
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = scores.select(
        "*",
        row_number().over(window),
        F.sum("score").over(window),
        lag(struct("name", "id")).over(window),
        lead(struct("name")).over(window),
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_single_group_with_constant_leading_sort_key_is_not_skewed(spark):
    df = spark.range(20_000).select(
        "id", lit("all").alias("team"), lit(1).alias("score")
    )
    with temporary_settings(spark, NO_BROADCAST):
        numbered_df = ordering.with_row_number(df, ["team"], ["score", "id"], "number")
        assert numbered_df.filter("number <> id + 1").isEmpty()
        assert largest_partition_share(numbered_df) < 0.15


@pytest.mark.parametrize("size", [0, 1, 6, ordering.MAX_SLICES - 1])
def test_with_count_below_counts_boundaries_less_than_key(spark, size):
    boundaries = [str(2 * i) for i in range(size)]
    result_df = ordering.with_count_below(
        spark.range(40_000), "below", col("id"), boundaries
    )
    assert result_df.filter(f"below <> least((id + 1) div 2, {size})").isEmpty()


def test_chained_window_functions_share_one_shuffle_on_large_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "task_count", lambda session: 8000)
    df = spark.range(200_000)
    window = ordering.RangePartitionedWindow(df, [], ["id"])
    numbered_df = window.compute(df, keep_slices=True, number=ordering.row_number())
    plan = physical_plan(
        window.compute(numbered_df, total=ordering.running_sum("number"))
    )
    main_branch = plan[: plan.index("Range")]
    assert main_branch.count("Window") == 2 and main_branch.count("Exchange") == 1


def test_rank_range_spans_tied_rows(scores):
    values = [row.score for row in scores.collect()]
    ranks_df = ordering.with_rank_range(scores, "score").select(
        "score", "first_place", "last_place"
    )
    assert set(rows_of(ranks_df)) == {
        (value, 1 + sum(v > value for v in values), sum(v >= value for v in values))
        for value in set(values)
    }


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    groups = {"one": [4], "even": [1, 2], "tied": [1, 5, 5, 9], "split": [1, 1, 8, 8]}
    groups["long"] = [i**2 for i in range(1000)]
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = ordering.exact_median(
        create_small_df(spark, rows, "g string, v int"), ["g"], "v", "m"
    )
    assert dict(medians_df.collect()) == {
        g: statistics.median(v) for g, v in groups.items()
    }


@pytest.mark.parametrize("lefts, rights", [(3, 1), (1, 3), (2, 0), (0, 2)])
def test_join_cohorts_by_rank_keeps_unmatched_left_rows_only(spark, lefts, rights):
    sizes = {"left": lefts, "right": rights}
    rows = [
        (side, n, f"{side}{n}")
        for side, size in sizes.items()
        for n in range(size, 0, -1)
    ]
    ranked_df = create_small_df(spark, rows, "side string, rank int, name string")
    pairs_df = join_cohorts_by_rank(
        ranked_df, ["rank"], "side", "left", "right", ["name"], left_size=lefts
    )
    assert pairs_df.select("rank", "left.name", "right.name").collect() == [
        (n, f"left{n}", f"right{n}" if n <= rights else None)
        for n in range(1, lefts + 1)
    ]


def test_first_and_last_per_key_preserve_null_values(spark):
    rows = [(1, "a", None, "x"), (2, "a", 5, "y"), (3, "a", 6, None), (4, None, 7, "z")]
    df = create_small_df(spark, rows, "row_id int, key string, number int, text string")
    assert rows_of(first_per_key(df, ["key"])) == [rows[0]]
    assert rows_of(last_per_key(df, ["key"])) == [rows[2]]
