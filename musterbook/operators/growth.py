"""Join characters' starting points to class paths, as input for ``functions.projection``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    nvl2,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from musterbook.functions.projection import StatProjection
from musterbook.operators.joins import fan_out, lookup_join, materialize_if_small
from musterbook.operators.membership import distinct_edges
from musterbook.operators.ordering import nulls_last_sort_keys
from musterbook.operators.rows import unpivot

PATH_KEY = ("class1", "class2")

_NAME_ORDERING = "by_name"


def build_class_paths(
    catalog: DataFrame, promotions: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Return one row per distinct promotion between catalog classes, from class1 to class2.

    Columns such as ``class2_max_spd`` hold both classes' base, growth and max for ``stats``.
    """
    stat_cols = [
        f"{prefix}_{stat}" for stat in stats for prefix in ("base", "growth", "max")
    ]
    paths = distinct_edges(promotions).toDF(*PATH_KEY)
    for class_col in PATH_KEY:
        renamed = [f"{col} AS {class_col}_{col}" for col in stat_cols]
        paths = paths.join(
            catalog.selectExpr(f"class_name AS {class_col}", *renamed), class_col
        )
    return materialize_if_small(paths)


def held_classes(class_links: DataFrame, paths: DataFrame) -> DataFrame:
    """Collect each character's linked classes that start a path into a sorted ``held`` array."""
    base_classes = paths.select(F.col("class1").alias("base_class"))
    promotable = lookup_join(class_links, base_classes, "base_class", "left_semi")
    sorted_classes = sort_array(collect_set("base_class"))
    return promotable.groupBy("char_id").agg(sorted_classes.alias("held"))


def build_starting_points(
    starts: DataFrame, traits: DataFrame, catalog: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Join each start whose class is in the catalog to its character's single row of ``traits``.

    Per stat, ``traits`` has the character's ``growth_*`` and cap modifier ``mod_*``, which defaults
    to 0 if the column is missing. Adds ``personal_*``: the starting value minus the class base.
    """
    class_bases = catalog.selectExpr(
        "class_name", *(f"base_{s} AS personal_{s}" for s in stats)
    )
    points = lookup_join(starts, traits, "char_id")
    points = lookup_join(points, class_bases, "class_name", like=starts)
    default_modifiers = {
        f"mod_{s}": lit(0) for s in stats if f"mod_{s}" not in traits.columns
    }
    personal_bases = {
        f"personal_{s}": expr(f"bigint(base_{s}) - personal_{s}") for s in stats
    }
    return points.withColumns({**default_modifiers, **personal_bases})


def join_eligible_paths(points: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each starting point to every path that begins at one of its ``held`` classes."""
    return lookup_join(
        points.withColumn("class1", explode("held")).drop("held"), paths, "class1"
    )


def _rank_tiebreakers(paths: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Rank paths from 0 within each ``ordering``: by a stat's final cap then name, or by name."""
    orderings = {stat: {"class_cap": F.col(f"class2_max_{stat}")} for stat in stats}
    orderings[_NAME_ORDERING] = {"class_cap": lit(None).cast("int")}
    window = Window.partitionBy("ordering").orderBy("class_cap", *PATH_KEY)
    unpivoted = unpivot(paths, PATH_KEY, "ordering", orderings)
    return materialize_if_small(
        unpivoted.withColumn("number", row_number().over(window) - 1)
    )


def select_best_eligible_paths(
    points: DataFrame, paths: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Select the eligible path with the highest non-null final value per starting point and stat.

    Ties are broken by lowest final cap if the point's caps are non-null, then by class names.
    These tiebreaker ranks are computed once. Value and rank are then packed into a single integer,
    so the selection is a hash aggregate rather than a sort of every candidate.
    Returns start_id, char_id, stat, class1, class2, hundredths and cap2.
    """
    ranks = _rank_tiebreakers(paths, stats)
    pivoted_ranks = (
        ranks.groupBy(*PATH_KEY)
        .pivot("ordering", [*stats, _NAME_ORDERING])
        .min("number")
    )
    ranked_paths = materialize_if_small(paths.join(pivoted_ranks, list(PATH_KEY)))
    radix = max(paths.count(), 1)

    def min_packed_key(stat: str) -> Column:
        rank = nvl2(F.col(f"mod_{stat}"), F.col(stat), F.col(_NAME_ORDERING))
        return F.min(rank - StatProjection(stat).hundredths(2) * radix).alias(stat)

    best_keys = (
        join_eligible_paths(points, ranked_paths)
        .groupBy("start_id", "char_id", *(f"mod_{stat}" for stat in stats))
        .agg(*map(min_packed_key, stats))
    )
    cols_by_stat = {
        stat: {"folded": F.col(stat), "modifier": F.col(f"mod_{stat}")}
        for stat in stats
    }
    join_keys = {
        "ordering": nvl2(F.col("modifier"), F.col("stat"), lit(_NAME_ORDERING)),
        "number": pmod("folded", lit(radix)).cast("int"),
    }
    best_per_stat = unpivot(
        best_keys, ["start_id", "char_id"], "stat", cols_by_stat
    ).withColumns(join_keys)
    return lookup_join(best_per_stat, ranks, list(join_keys)).select(
        "start_id",
        "char_id",
        "stat",
        *PATH_KEY,
        expr(f"(number - folded) div {radix}").alias("hundredths"),
        (F.col("class_cap").cast("long") + F.col("modifier")).alias("cap2"),
    )


def cross_join_ranked_paths(
    points: DataFrame, levels: DataFrame, paths: DataFrame, projection: StatProjection
) -> DataFrame:
    """Return one row per starting point and path, ranked in ``place`` and emitted in that order.

    Paths are ranked by highest final value, then lowest final cap, nulls last. A character's own
    stats shift all of its paths equally, so the order depends only on the level and on whether the
    value and cap are null. Paths are ranked once per such combination, which avoids sorting the
    many starting points. ``levels`` must contain every ``base_level`` in ``points``.
    """
    stat, level = projection.stat, F.col("base_level")
    ranking_key = struct(
        level,
        (F.col(f"personal_{stat}") + F.col(f"growth_{stat}"))
        .isNull()
        .alias("value_unknown"),
        F.col(f"mod_{stat}").isNull().alias("cap_unknown"),
    ).alias("situation")
    zero_or_null = explode(array(lit(0), lit(None)))
    placeholder_points = (
        levels.select(level)
        .distinct()
        .withColumn(f"growth_{stat}", lit(0))
        .withColumn(f"personal_{stat}", zero_or_null)
        .withColumn(f"mod_{stat}", zero_or_null)
    )
    sort_key = struct(
        *nulls_last_sort_keys(-projection.hundredths(2)),
        *nulls_last_sort_keys(projection.cap(2)),
        *PATH_KEY,
    )
    sorted_paths = sort_array(
        collect_list(struct(sort_key, struct(*paths.columns).alias("path")))
    )
    rankings = (
        fan_out(placeholder_points, paths)
        .groupBy(ranking_key)
        .agg(sorted_paths["path"].alias("paths"))
    )
    return (
        lookup_join(
            points.select("*", ranking_key),
            materialize_if_small(rankings, 1000),
            "situation",
        )
        .select(*points.columns, posexplode("paths").alias("index", "path"))
        .select(*points.columns, "path.*", (F.col("index") + 1).alias("place"))
    )
