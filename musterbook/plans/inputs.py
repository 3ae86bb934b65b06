"""Shared readers for report inputs. Raw tables are deduplicated to the first row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, when

from musterbook.datasets import POLL_ENTRY_KEY, STATS
from musterbook.functions.columns import all_not_null, true_flag_names
from musterbook.operators.rows import join_first_per_key, first_per_key
from musterbook.sources.tables import read_table, read_tables

MALE = "male"
FEMALE = "female"
GROWTH_COLUMNS = [f"growth_{stat}" for stat in STATS]


def single_gender(is_male: str = "is_male", is_female: str = "is_female") -> Column:
    """Return 'male' or 'female' when one flag is true and the other false, otherwise null."""
    male, female = col(is_male), col(is_female)
    return when(male & ~female, MALE).when(female & ~male, FEMALE)


def characters(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return char_id and ``columns`` from each character's first roster row."""
    roster = read_table(spark, data_dir, "character_roster")
    return first_per_key(roster, ["char_id"]).select("char_id", *columns)


def read_disallowed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (class_name, gender) pairs that the catalog disallows."""
    disallowed_genders = true_flag_names(
        {MALE: ~col("can_be_male"), FEMALE: ~col("can_be_female")}
    )
    catalog = read_table(spark, data_dir, "class_catalog")
    return catalog.select("class_name", explode(disallowed_genders).alias("gender"))


def read_growth_rates(
    spark: SparkSession, data_dir: str, columns: list[str] = GROWTH_COLUMNS
) -> DataFrame:
    """Return char_id and ``columns`` from each character's first growth row, if none is null."""
    growths = first_per_key(
        read_table(spark, data_dir, "character_growths"), ["char_id"]
    )
    return growths.select("char_id", *columns).filter(all_not_null(columns))


def vote_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll entry with the ranking and votes from its first vote record."""
    votes = read_table(spark, data_dir, "poll_votes")
    return first_per_key(votes, POLL_ENTRY_KEY).select(
        *POLL_ENTRY_KEY, "ranking", "votes"
    )


def read_vote_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll entries whose first vote record has a non-null vote count."""
    return (
        vote_entries(spark, data_dir).filter(col("votes").isNotNull()).drop("ranking")
    )


def read_gender_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll entry with the flags and row_id from its first gender record."""
    gender = read_table(spark, data_dir, "poll_gender")
    return first_per_key(gender, POLL_ENTRY_KEY).select(
        *POLL_ENTRY_KEY, "is_male", "is_female", "row_id"
    )


def read_cohort_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose first gender record is only male or only female, as ``cohort``.

    Ranking and votes come from the entry's first vote record, and are null if it has none.
    """
    poll_dfs = read_tables(spark, data_dir, "poll_votes", "poll_gender")
    entries = join_first_per_key(
        [df.drop("reported_at") for df in poll_dfs], POLL_ENTRY_KEY
    )
    cohorts = entries.select(
        *POLL_ENTRY_KEY, single_gender().alias("cohort"), "ranking", "votes"
    )
    return cohorts.filter(col("cohort").isNotNull())
