"""Select the optimal party for each story route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from musterbook.datasets import CLASS_WEAPONS, ROUTES, STATS, WEAPON_RANKS
from musterbook.functions.columns import all_not_null
from musterbook.functions.projection import StatProjection, from_hundredths
from musterbook.operators.assignment import assign_slots
from musterbook.operators.growth import PATH_KEY, join_eligible_paths
from musterbook.operators.joins import lookup_join, materialize_if_small
from musterbook.operators.rows import first_per_key, top_n_per_group
from musterbook.operators.validation import split_valid_invalid
from musterbook.plans.inputs import read_disallowed_classes, characters, single_gender
from musterbook.plans.projections import GrowthTables
from musterbook.sources.tables import read_parent_tables
from musterbook.workspace import materialize


def _get_playable_starts(tables: GrowthTables, roster: DataFrame) -> DataFrame:
    """Return the starting points with complete stats, flagged by the routes they are playable in."""
    roster_routes = struct(*ROUTES).alias("plays")
    attributes = roster.select(
        "char_id", single_gender().alias("gender"), roster_routes
    )
    # Child starts have no route flags, so only the roster determines their availability.
    children = tables.children(tables.held, attributes).withColumns(
        dict.fromkeys(ROUTES, lit(True))
    )
    required_cols = [
        "base_level",
        *(f"{f}_{s}" for f in ("personal", "growth", "mod") for s in STATS),
    ]
    route_flags = [(col(route) & col("plays")[route]).alias(route) for route in ROUTES]
    starting_points = (
        tables.adults(tables.held, attributes)
        .unionByName(children)
        .filter(all_not_null(required_cols))
    )
    return materialize(
        starting_points.select(
            "char_id", "gender", "held", *route_flags, *required_cols
        )
    )


def _score_builds(
    starting_points: DataFrame, paths: DataFrame, disallowed: DataFrame
) -> DataFrame:
    """Return each character's best ``score``, in hundredths, per ``route`` and path."""
    candidates = join_eligible_paths(starting_points, paths)
    for class_col in PATH_KEY:
        candidates = lookup_join(
            candidates,
            disallowed.toDF(class_col, "gender"),
            [class_col, "gender"],
            "left_anti",
        )
    score = sum(StatProjection(stat).playable_hundredths() for stat in STATS)
    return (
        candidates.withColumn("score", score)
        .groupBy("char_id", *PATH_KEY)
        .agg(*(F.max(when(col(route), col("score"))).alias(route) for route in ROUTES))
        .unpivot(["char_id", *PATH_KEY], list(ROUTES), "route", "score")
        .filter(col("score").isNotNull())
    )


def party_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the strongest party per route, assigning a different character to each weapon type.

    A member must be playable in the route, have a start in it, and take a path allowed by its
    reclass links and gender. It is assigned a weapon of the path's promoted class. Its ``score`` is
    the sum of its eight final in-game stats, using its best start with complete data. The
    assignment maximizes the number of weapon types covered first, then the total score.

    Class weapon rows that fail validation or have no recognized rank are ignored.
    """
    tables = GrowthTables(spark, data_dir)
    ranked_weapons = tables.read(CLASS_WEAPONS).filter(
        col("max_rank").isin(*WEAPON_RANKS)
    )
    valid_weapons, _ = split_valid_invalid(
        ranked_weapons,
        CLASS_WEAPONS,
        read_parent_tables(spark, data_dir, CLASS_WEAPONS),
    )
    weapons = materialize_if_small(
        valid_weapons.drop("row_id").withColumnRenamed("class_name", "class2")
    )
    num_slots = max(weapons.select("weapon_type").distinct().count(), 1)

    starting_points = _get_playable_starts(
        tables, characters(spark, data_dir, "is_male", "is_female", *ROUTES)
    )
    builds = _score_builds(
        starting_points, tables.paths, read_disallowed_classes(spark, data_dir)
    )
    # Prune early: a character outside the top N on every path cannot be top N for any weapon.
    top_builds = top_n_per_group(
        builds, ["route", *PATH_KEY], [desc("score"), "char_id"], num_slots
    )
    with_weapons = lookup_join(top_builds, weapons, "class2").withColumn(
        "shortfall", -col("score")
    )
    assignment_key = ["route", "weapon_type", "char_id"]
    candidates = first_per_key(with_weapons, assignment_key, ["shortfall", *PATH_KEY])
    party = assign_slots(
        candidates.select(*assignment_key, *PATH_KEY, "max_rank", "score"),
        *assignment_key,
        "score",
        num_slots,
    )
    return party.withColumn("score", from_hundredths(col("score")))
