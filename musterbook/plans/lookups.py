"""Simple lookup queries over the roster, poll and level-up request tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    struct,
    when,
)

from musterbook.datasets import ADULT_GROWTHS, POLL_ENTRY_KEY, STATS
from musterbook.functions.columns import all_not_null
from musterbook.functions.projection import (
    LAST_UNPROMOTED_LEVEL,
    PROMOTED_LEVELUPS,
    expected_hundredths,
    from_hundredths,
)
from musterbook.operators.growth import PATH_KEY, join_eligible_paths
from musterbook.operators.joins import fan_out, lookup_join
from musterbook.operators.membership import distinct_edges, distinct_links
from musterbook.operators.rows import first_per_key
from musterbook.plans.inputs import (
    GROWTH_COLUMNS,
    characters,
    read_gender_entries,
    vote_entries,
)
from musterbook.plans.levelups import (
    REQUEST_PARAM_COLUMNS,
    distinct_requests,
    stage_is_valid,
)
from musterbook.plans.projections import GrowthTables
from musterbook.sources.tables import read_declared, read_table, read_tables
from musterbook.workspace import repartition_for_compute

DEFAULT_GAME = "Banners of Ulmareth"


def roster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roster rows with display columns for game title, name and class prepended."""
    roster = read_table(spark, data_dir, "character_roster").alias("roster")
    return roster.select(
        lit(DEFAULT_GAME).alias("Game Title"),
        col("english_name").alias("Name (Short)"),
        col("class_name").alias("Starting Class"),
        "roster.*",
    )


def game_reports(
    spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME
) -> DataFrame:
    """Return all vote records whose title exactly matches ``game``."""
    return read_table(spark, data_dir, "poll_votes").filter(col("game") == game)


def route_exclusives(
    spark: SparkSession,
    data_dir: str,
    present: str = "route_a",
    absent: str = "route_b",
) -> DataFrame:
    """Return the roster rows playable in the ``present`` route but not in the ``absent`` route."""
    roster = read_table(spark, data_dir, "character_roster")
    return roster.filter(col(present) & ~col(absent)).select(
        "row_id", "char_id", "class_name"
    )


def late_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters with no unpromoted level-ups left at their lowest starting level."""
    lowest_levels = (
        read_table(spark, data_dir, "character_starts")
        .groupBy("char_id")
        .agg(F.min("base_level").alias("lowest_level"))
    )
    late_starts = lowest_levels.filter(col("lowest_level") >= LAST_UNPROMOTED_LEVEL)
    return characters(spark, data_dir, "class_name").join(late_starts, "char_id")


def promotion_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each character's base classes to the classes they promote to."""
    links, promotions = read_tables(spark, data_dir, "reclasses", "class_promotions")
    options = lookup_join(
        distinct_links(links), distinct_edges(promotions), "base_class"
    )
    return options.select("char_id", "base_class", "promoted_class")


def flagged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join vote entries to gender entries on the composite key (char_id, game)."""
    gender_flags = read_gender_entries(spark, data_dir).drop("row_id")
    return vote_entries(spark, data_dir).join(gender_flags, list(POLL_ENTRY_KEY))


def roster_poll_results(
    spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME
) -> DataFrame:
    """Return every character with its ranking and votes for ``game``, or nulls if it has no entry."""
    results = vote_entries(spark, data_dir).filter(col("game") == game).drop("game")
    return characters(spark, data_dir, "class_name").join(results, "char_id", "left")


def path_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join characters with catalog paths, flagging those their reclass links make eligible."""
    tables = GrowthTables(spark, data_dir, stats=())
    is_open = coalesce(array_contains("held", col("class1")), lit(False))
    roster = repartition_for_compute(
        characters(spark, data_dir).join(tables.held, "char_id", "left"), "char_id"
    )
    return fan_out(roster, tables.paths).select(
        "char_id", *PATH_KEY, is_open.alias("is_open")
    )


def movement_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's movement in its starting class and both classes of each eligible path."""
    tables = GrowthTables(spark, data_dir, stats=())
    starts = read_table(spark, data_dir, "character_starts")
    starting_classes = starts.select(
        col("row_id").alias("start_id"), "char_id", "class_name"
    )
    stages = join_eligible_paths(
        lookup_join(starting_classes, tables.held, "char_id"), tables.paths
    )
    movement = tables.catalog.select("class_name", "base_mov")
    movement_columns = {
        "class_name": "start_movement",
        "class1": "movement1",
        "class2": "movement2",
    }
    for join_key, movement_column in movement_columns.items():
        stages = lookup_join(stages, movement.toDF(join_key, movement_column), join_key)
    return stages.select("start_id", "char_id", *PATH_KEY, *movement_columns.values())


def _read_requested_char_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "levelup_requests").select("char_id").distinct()


def requested_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters with at least one level-up request."""
    roster = characters(spark, data_dir, "class_name")
    return roster.join(
        _read_requested_char_ids(spark, data_dir), "char_id", "left_semi"
    )


def unrequested_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters with no level-up requests."""
    roster = characters(spark, data_dir, "class_name")
    return roster.join(
        _read_requested_char_ids(spark, data_dir), "char_id", "left_anti"
    )


def class_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of characters linked to each base class."""
    links = read_table(spark, data_dir, "reclasses").filter(
        all_not_null(["base_class"])
    )
    return links.groupBy("base_class").agg(
        count_distinct("char_id").alias("characters")
    )


def games_by_field_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct characters per game in the poll, sorted by count descending."""
    return (
        read_table(spark, data_dir, "poll_votes")
        .filter(all_not_null(POLL_ENTRY_KEY))
        .groupBy("game")
        .agg(count_distinct("char_id").alias("entries"))
        .orderBy(desc("entries"), "game")
    )


def published_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked poll entries sorted by published ranking, breaking ties by char_id and game."""
    ranked = vote_entries(spark, data_dir).filter(all_not_null(["ranking"]))
    return ranked.orderBy("ranking", *POLL_ENTRY_KEY)


def fastest_growers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adults sorted by total growth descending, then by total cap modifier ascending."""
    adults = first_per_key(read_declared(spark, data_dir, ADULT_GROWTHS), ["char_id"])
    modifier_columns = [
        name for name in ADULT_GROWTHS.columns if name.startswith("mod_")
    ]
    return adults.select(
        "char_id",
        sum(col(name).cast("long") for name in GROWTH_COLUMNS).alias("total_growth"),
        sum(col(name).cast("long") for name in modifier_columns).alias(
            "total_modifier"
        ),
    ).orderBy(desc("total_growth"), asc_nulls_last("total_modifier"), "char_id")


def all_poll_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null entry keys across both poll tables."""
    votes, gender = read_tables(spark, data_dir, "poll_votes", "poll_gender")
    return (
        votes.select(*POLL_ENTRY_KEY)
        .union(gender.select(*POLL_ENTRY_KEY))
        .filter(all_not_null(POLL_ENTRY_KEY))
        .distinct()
    )


def start_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start's stat total, level-ups left, and total if each one raised every stat."""
    total = sum(col(f"base_{stat}").cast("long") for stat in STATS)
    levelups_left = (
        LAST_UNPROMOTED_LEVEL - col("base_level").cast("long") + PROMOTED_LEVELUPS
    )
    return read_table(spark, data_dir, "character_starts").select(
        col("row_id").alias("start_id"),
        "char_id",
        total.alias("stat_total"),
        levelups_left.alias("levelups_left"),
        (total + len(STATS) * levelups_left).alias("perfect_total"),
    )


def stats_before_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each adult start's exact expected stats at promotion, assuming no class change.

    Starts in a promoted class cannot promote again and are excluded. Starts above
    ``LAST_UNPROMOTED_LEVEL`` get no level-ups and keep their base stats.
    """
    tables = GrowthTables(spark, data_dir)
    unpromoted = tables.catalog.filter(~col("is_promoted"))
    class_rates = unpromoted.select("class_name", struct(*GROWTH_COLUMNS).alias("job"))
    levels_left = LAST_UNPROMOTED_LEVEL - col("base_level").cast("long")
    levelups = when(levels_left < 0, 0).otherwise(levels_left)

    def expected_stat(stat: str) -> Column:
        rate = col(f"job.growth_{stat}").cast("long") + col(f"growth_{stat}")
        return from_hundredths(expected_hundredths(col(f"base_{stat}"), rate, levelups))

    return lookup_join(tables.adults(), class_rates, "class_name").select(
        "start_id",
        "char_id",
        *(expected_stat(stat).alias(f"expected_{stat}") for stat in STATS),
    )


def streak_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of gaining at every level, and at none, for each valid first stage."""
    gain_probability = col("rate1") / 100
    return (
        distinct_requests(spark, data_dir, "levels1", "rate1")
        .filter(stage_is_valid(1))
        .select(
            "request_id",
            F.pow(gain_probability, "levels1").alias("every_time"),
            F.pow(1 - gain_probability, "levels1").alias("never"),
        )
    )


def request_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests by whether they need a calculation, and flag single-stage requests."""
    target = col("target_gains")
    outlook = (
        when(~all_not_null(REQUEST_PARAM_COLUMNS), "incomplete")
        .when(~(stage_is_valid(1) & stage_is_valid(2)), "out_of_range")
        .when(target <= 0, "certain")
        .when(target > col("levels1").cast("long") + col("levels2"), "impossible")
        .otherwise("open")
    )
    single_stage = (col("levels1") > 0) != (col("levels2") > 0)
    return distinct_requests(spark, data_dir, *REQUEST_PARAM_COLUMNS).select(
        "request_id", outlook.alias("outlook"), single_stage.alias("single_stage")
    )
