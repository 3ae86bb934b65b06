"""Completeness and consistency checks that the declared table constraints do not cover."""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    explode,
    lit,
    struct,
    try_element_at,
    when,
)

from musterbook.datasets import ADULT_STARTS, POLL_ENTRY_KEY, ROUTES
from musterbook.functions.columns import all_of, all_not_null, any_of, true_flag_names
from musterbook.operators.joins import lookup_join
from musterbook.operators.membership import class_routes
from musterbook.operators.rows import union_by_name
from musterbook.operators.spelling import group_spelling_variants, suggest_names
from musterbook.plans.inputs import (
    read_disallowed_classes,
    characters,
    read_gender_entries,
    single_gender,
)
from musterbook.sources.tables import read_declared, read_table, read_tables
from musterbook.workspace import materialize, store_sized

# How a character can access a class, ordered from most to least direct.
_CLASS_ACCESS_TYPES = ("start", "reclass", "promotion")
_CHARACTER_TABLES = ("reclasses", "character_growths", "character_starts")
_POLL_TABLES = ("poll_votes", "poll_gender")
_LEAP_YEAR = 2024


def roster_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters with no reclass, growth or start rows, or no start in one of their routes."""
    reclasses, growths, starts = read_tables(spark, data_dir, *_CHARACTER_TABLES)
    checks = {"has_reclasses": reclasses, "has_growths": growths, "has_start": starts}
    start_columns = {route: f"starts_in_{route}" for route in ROUTES}
    flag_columns = [*checks, *start_columns.values()]
    presence_flags = (
        union_by_name(df.withColumn(check, lit(True)) for check, df in checks.items())
        .withColumnsRenamed(start_columns)
        .groupBy("char_id")
        .agg(*(bool_or(flag).alias(flag) for flag in flag_columns))
    )
    # Start rows for children have no route flags, so only adults are checked for missing routes.
    is_adult = ~col("is_child")
    missing_routes = {
        route: is_adult & col(route) & ~col(start_columns[route]) for route in ROUTES
    }
    return (
        characters(spark, data_dir, "is_child", *ROUTES)
        .join(presence_flags, "char_id", "left")
        .fillna(False)
        .filter(~all_of(map(col, checks)) | any_of(missing_routes.values()))
        .withColumn("missing_routes", array_join(true_flag_names(missing_routes), ","))
        .select("char_id", *checks, "missing_routes")
    )


def impossible_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster rows whose birthday is incomplete or is not a valid date in any year."""
    day = col("birthday_day")
    month = col("birthday_month")
    month_lengths = lit(
        [monthrange(_LEAP_YEAR, month_number)[1] for month_number in range(1, 13)]
    )
    problem = (
        when(day.isNull() != month.isNull(), "incomplete")
        .when(~month.between(1, 12), "no_such_month")
        .when(~day.between(1, try_element_at(month_lengths, month)), "no_such_day")
    )
    return (
        read_table(spark, data_dir, "character_roster")
        .select("row_id", "char_id", day, month, problem.alias("problem"))
        .filter(col("problem").isNotNull())
    )


def route_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adult start rows in routes where the roster marks the character as not playable."""
    starts = read_declared(spark, data_dir, ADULT_STARTS).select(
        col("row_id").alias("start_id"), "char_id", "chapter", *ROUTES
    )
    roster = characters(spark, data_dir, *ROUTES).select(
        "char_id", struct(*ROUTES).alias("plays")
    )
    mismatch_flags = {route: col(route) & ~col("plays")[route] for route in ROUTES}
    return lookup_join(starts, roster, "char_id").select(
        "start_id",
        explode(true_flag_names(mismatch_flags)).alias("route"),
        "char_id",
        "chapter",
    )


def gender_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poll entries whose gender flags conflict with the roster for the same ``char_id``."""
    roster = characters(spark, data_dir, "is_male", "is_female").toDF(
        "char_id", "roster_male", "roster_female"
    )
    poll = (
        read_gender_entries(spark, data_dir)
        .drop("row_id")
        .toDF(*POLL_ENTRY_KEY, "poll_male", "poll_female")
    )
    has_conflict = any_of(
        col(f"roster_{gender}") != col(f"poll_{gender}")
        for gender in ("male", "female")
    )
    return (
        lookup_join(
            poll, roster, "char_id", like=read_table(spark, data_dir, "poll_gender")
        )
        .filter(has_conflict)
        .select(
            *POLL_ENTRY_KEY, "roster_male", "roster_female", "poll_male", "poll_female"
        )
    )


def class_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find starting or reachable classes that are not allowed for the character's gender."""
    disallowed_classes = read_disallowed_classes(spark, data_dir)
    roster = characters(spark, data_dir, "is_male", "is_female", "class_name").select(
        "char_id", "class_name", single_gender().alias("gender")
    )
    start_conflicts = lookup_join(
        roster, disallowed_classes, ["class_name", "gender"], "left_semi"
    )
    # Few classes are gender-restricted, so filter to those before joining with the roster.
    class_access = class_routes(
        *read_tables(spark, data_dir, "reclasses", "class_promotions")
    )
    reachable_conflicts = (
        lookup_join(class_access, disallowed_classes, "class_name")
        .distinct()
        .join(roster.drop("class_name"), ["char_id", "gender"], "left_semi")
        .withColumn("way", when(col("promoted"), 2).otherwise(1))
    )
    return (
        union_by_name([start_conflicts.withColumn("way", lit(0)), reachable_conflicts])
        .groupBy("char_id", "class_name", "gender")
        .agg(lit(list(_CLASS_ACCESS_TYPES))[F.min("way")].alias("via"))
    )


def poll_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in either poll table whose key has no match in the other table.

    ``name_known`` and ``game_known`` indicate whether each part of the composite key appears in
    the other table, which helps identify the mistyped column.
    """
    poll_rows = union_by_name(
        read_table(spark, data_dir, name).select(
            lit(name).alias("table_name"), "row_id", *POLL_ENTRY_KEY
        )
        for name in _POLL_TABLES
    ).filter(all_not_null(POLL_ENTRY_KEY))
    presence_flags = [
        bool_or(col("table_name") == name).alias(name) for name in _POLL_TABLES
    ]
    entries = materialize(poll_rows.groupBy(*POLL_ENTRY_KEY).agg(*presence_flags))
    # A key's values always appear in its source table, so a value is known if both tables have it.
    unmatched_keys = entries.filter(~all_of(map(col, _POLL_TABLES))).select(
        *POLL_ENTRY_KEY
    )
    flagged_keys = unmatched_keys
    flag_columns = {"char_id": "name_known", "game": "game_known"}
    for key_column, flag_column in flag_columns.items():
        value_flags = entries.groupBy(key_column).agg(
            all_of(map(bool_or, _POLL_TABLES)).alias(flag_column)
        )
        flagged_keys = lookup_join(
            flagged_keys, value_flags, key_column, like=unmatched_keys
        )
    return lookup_join(poll_rows, store_sized(flagged_keys), POLL_ENTRY_KEY).select(
        *poll_rows.columns, *flag_columns.values()
    )


def misspelled_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest fuzzy match for each character name that is missing from the roster."""
    known_names = read_table(spark, data_dir, "character_roster").select("char_id")
    unknown_names = materialize(
        union_by_name(
            df.select("char_id")
            for df in read_tables(spark, data_dir, *_CHARACTER_TABLES)
        )
        .filter(col("char_id").isNotNull())
        .groupBy("char_id")
        .agg(count("*").alias("row_count"))
        .join(known_names.distinct(), "char_id", "left_anti")
    )
    return suggest_names(unknown_names, known_names, "char_id").withColumnRenamed(
        "char_id", "unknown_name"
    )


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate spellings of a name within each game, across both poll tables.

    Spelling variants split an entry's votes or prevent it from joining to its gender row.
    """
    names = union_by_name(
        df.select(*POLL_ENTRY_KEY) for df in read_tables(spark, data_dir, *_POLL_TABLES)
    )
    return group_spelling_variants(names, "char_id", ["game"])
