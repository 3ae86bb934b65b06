"""Test that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from musterbook.operators import joins
from musterbook.session import temporary_settings
from tests.support import NO_BROADCAST, largest_partition_share, rows_of


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and a sixth a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(30_000).select("id", key.alias("key"))


@pytest.fixture
def labels(spark):
    """Return a lookup table with two rows per key and a narrower key type than ``facts``."""
    return spark.range(600).selectExpr("int(id % 300) AS key", "id AS label")


def test_find_hot_keys_returns_only_high_frequency_keys(facts):
    hot_keys_df = (
        facts.filter("key = 0 OR key IS NULL").select(xxhash64("key")).distinct()
    )
    assert sorted(joins.find_hot_keys(facts, ["key"])) == [
        key for (key,) in rows_of(hot_keys_df)
    ]
    assert joins.find_hot_keys(facts, ["id"]) == []
    assert joins.find_hot_keys(facts.limit(0), ["key"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, labels, how):
    with temporary_settings(spark, NO_BROADCAST):
        salted_df = joins.lookup_join(facts, labels, "key", how)
        assert rows_of(salted_df) == rows_of(facts.join(labels, "key", how))


def test_salted_lookup_join_reduces_partition_skew(spark, facts, labels):
    with temporary_settings(spark, NO_BROADCAST):
        assert largest_partition_share(facts.join(labels, "key", "left")) > 0.33
        assert (
            largest_partition_share(joins.lookup_join(facts, labels, "key", "left"))
            < 0.25
        )


def test_lookup_join_rejects_full_outer_join(facts, labels):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(facts, labels, "key", "full")


def test_skew_join_handles_hot_key_on_both_sides(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(6000).select(col("id").alias(name), key) for name in "ab"
    )
    checksum_aggs = [count("*"), bit_xor(xxhash64("a", "b"))]
    with temporary_settings(spark, NO_BROADCAST):
        joined_df = joins.skew_join(left_df, right_df, ["key"])
        assert (
            joined_df.agg(*checksum_aggs).first()
            == left_df.join(right_df, "key").agg(*checksum_aggs).first()
        )
        assert largest_partition_share(joined_df) < 0.33


@pytest.mark.parametrize("max_inline", [100, 2])
def test_fan_out_returns_cartesian_product(spark, max_inline):
    options = [("a", 1), ("a", 1), (None, 2), ('"b"\n', None), ("", 4)]
    options_df = spark.createDataFrame(options, "name string, size int")
    product_df = joins.fan_out(spark.range(3), options_df, max_inline)
    assert sorted(rows_of(product_df), key=repr) == sorted(
        ((row_id, *option) for row_id in range(3) for option in options), key=repr
    )


@pytest.mark.parametrize("max_inline", [100, 2])
def test_fan_out_sorted_matches_sorted_cross_join(spark, facts, max_inline):
    options_df = spark.range(5).selectExpr("nullif(id % 4, 3) AS step")
    sort_cols = [-(col("id") % 7) * col("step"), "step", "id"]
    actual_df = joins.fan_out_sorted(facts, options_df, "key", sort_cols, max_inline)
    expected_df = facts.crossJoin(options_df).orderBy("key", *sort_cols)
    assert actual_df.toArrow().to_pydict() == expected_df.toArrow().to_pydict()


def test_fan_out_sorted_bounds_partition_size_despite_hot_keys(spark, facts):
    options_df = spark.range(5).toDF("step")
    product_df = joins.fan_out_sorted(
        facts, options_df, "key", ["step", "id"], rows_per_sort=7500
    )
    assert largest_partition_share(product_df) * 150_000 < 1.5 * 7500


def test_only_small_results_are_materialized_locally(spark):
    assert joins.materialize_if_small(spark.range(5), max_rows=5).isLocal()
    large_df = joins.materialize_if_small(spark.range(6), max_rows=5)
    assert not large_df.isLocal() and large_df.count() == 6


def test_compute_per_distinct_matches_per_row_computation(spark, facts):
    derived_cols = {"square": col("key") * col("key")}
    with temporary_settings(spark, NO_BROADCAST):
        actual_df = joins.compute_per_distinct(facts, ["key"], derived_cols)
        assert rows_of(actual_df) == rows_of(facts.withColumns(derived_cols))
