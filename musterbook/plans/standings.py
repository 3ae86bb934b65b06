"""Reports on the distribution of poll votes by entry, character, game and class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from musterbook.datasets import POLL_ENTRY_KEY
from musterbook.functions.columns import all_not_null, argmax_by_score
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordering import exact_median, with_row_number, with_rank_range
from musterbook.operators.rows import top_n_per_group
from musterbook.plans.inputs import (
    characters,
    read_cohort_entries,
    read_gender_entries,
    single_gender,
    vote_entries,
    read_vote_entries,
)
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize, store_sized

VOTE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _distance_from_range(value: Column, low: Column, high: Column) -> Column:
    return value - greatest(low, least(value, high))


def poll_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each entry's published rank falls outside the range implied by its votes.

    Tied entries may be listed in any order, so each has a best and a worst valid rank.
    """
    entries_df = materialize(
        vote_entries(spark, data_dir).filter(all_not_null(["ranking", "votes"]))
    )
    ranked_df = with_rank_range(entries_df, "votes")
    numbered_df = with_row_number(
        ranked_df, [], ["ranking", *POLL_ENTRY_KEY], "listed_place", like=entries_df
    )
    best_rank = col("first_place")
    worst_rank = col("last_place")
    return numbered_df.select(
        *entries_df.columns,
        "listed_place",
        best_rank.alias("best_place"),
        worst_rank.alias("worst_place"),
        _distance_from_range(col("listed_place"), best_rank, worst_rank).alias(
            "places_off"
        ),
    )


def game_vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry counts, votes and vote share by game and cohort.

    A null cohort marks a game's subtotal, and a null game marks the grand total.
    """
    cohort = coalesce(single_gender(), lit("other")).alias("cohort")
    cohort_totals_df = materialize(
        vote_entries(spark, data_dir)
        .join(read_gender_entries(spark, data_dir), list(POLL_ENTRY_KEY), "left")
        .groupBy("game", cohort)
        .agg(
            count("*").alias("entries"),
            F.sum(coalesce("votes", lit(0))).alias("total_votes"),
            F.min("ranking").alias("best_ranking"),
        )
    )
    grand_total = cohort_totals_df.agg(F.sum("total_votes")).scalar()
    return (
        cohort_totals_df.rollup("game", "cohort")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("total_votes").alias("total_votes"),
            F.min("best_ranking").alias("best_ranking"),
        )
        .withColumn("vote_share", try_divide("total_votes", grand_total))
    )


def game_top_entries(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each game's top male and female entries by votes. Ties share a rank and are all kept.

    Ranks are computed over distinct vote counts, so a large tie cannot skew a single task.
    """
    group_keys = ["game", "cohort"]
    entries_df = materialize(
        read_cohort_entries(spark, data_dir).drop("ranking").dropna()
    )
    tie_counts_df = entries_df.groupBy(*group_keys, "votes").agg(
        count("*").alias("tied")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("votes"))
    rank = F.sum("tied").over(rank_window) - col("tied") + 1
    votes_behind = first("votes").over(rank_window).cast("long") - col("votes")
    top_ranks_df = (
        top_n_per_group(tie_counts_df, group_keys, [desc("votes")], top_n)
        .select(
            *group_keys,
            "votes",
            rank.alias("place"),
            votes_behind.alias("votes_behind"),
        )
        .filter(col("place") <= top_n)
    )
    return lookup_join(
        entries_df, store_sized(top_ranks_df), [*group_keys, "votes"]
    ).select(*group_keys, "char_id", col("place").cast("int"), "votes", "votes_behind")


def character_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's total votes across games, top-voted game and overall rank."""
    totals_df = materialize(
        read_vote_entries(spark, data_dir)
        .groupBy("char_id")
        .agg(
            count("*").alias("games"),
            F.sum("votes").alias("total_votes"),
            argmax_by_score("game", "votes").alias("best_game"),
        )
    )
    ranked_df = with_rank_range(totals_df, "total_votes")
    return ranked_df.select(*totals_df.columns, col("first_place").alias("place"))


def class_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate character votes by starting class, with the median and the top-voted character."""
    scores_df = (
        read_vote_entries(spark, data_dir)
        .groupBy("char_id")
        .agg(F.sum("votes").alias("score"))
    )
    characters_df = materialize(
        characters(spark, data_dir, "class_name").join(scores_df, "char_id", "left")
    )
    totals_df = characters_df.groupBy("class_name").agg(
        count("*").alias("characters"),
        count("score").alias("voted_characters"),
        F.sum("score").alias("total_votes"),
        argmax_by_score("char_id", "score").alias("favorite"),
    )
    voted_df = characters_df.filter(all_not_null(["class_name", "score"]))
    count_columns = ["characters", "voted_characters", "total_votes"]
    return (
        read_table(spark, data_dir, "class_catalog")
        .join(totals_df, "class_name", "left")
        .join(
            exact_median(voted_df, ["class_name"], "score", "median_votes"),
            "class_name",
            "left",
        )
        .select("class_name", *count_columns, "median_votes", "favorite")
        .fillna(0, count_columns)
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper vote quantiles per game and overall (null game)."""
    quantiles = percentile_approx(
        "votes", list(VOTE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(VOTE_QUANTILES)
    ]
    return (
        read_vote_entries(spark, data_dir)
        .rollup("game")
        .agg(count("*").alias("entries"), *quantile_columns)
    )
