"""Resolve the classes each character can reach and the weapons those classes grant.

Inputs are ``links_df`` (char_id, base_class), ``promotions_df`` (base_class, promoted_class) and
``class_weapons_df`` (class_name, weapon_type). Null keys never match and duplicates add no new
results. Promotions and weapons are joined first, so the large links table is joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)

from musterbook.functions.columns import all_not_null
from musterbook.operators.joins import lookup_join, materialize_if_small

LINK_KEY = ("char_id", "base_class")
EDGE_KEY = ("base_class", "promoted_class")


def distinct_links(links_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (char_id, base_class) pairs."""
    return links_df.select(*LINK_KEY).filter(all_not_null(LINK_KEY)).distinct()


def distinct_edges(promotions_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (base_class, promoted_class) pairs."""
    return promotions_df.select(*EDGE_KEY).filter(all_not_null(EDGE_KEY)).distinct()


def class_routes(links_df: DataFrame, promotions_df: DataFrame) -> DataFrame:
    """Return one (char_id, class_name, promoted) row per route from a character to a class.

    A class is reached directly or through exactly one promotion. The result is not deduplicated,
    which saves a shuffle for callers that aggregate it anyway.
    """
    base_route = struct(
        col("base_class").alias("class_name"), lit(False).alias("promoted")
    )
    promoted_route = struct(
        col("promoted_class").alias("class_name"), lit(True).alias("promoted")
    )
    routes_df = (
        promotions_df.filter(all_not_null(EDGE_KEY))
        .select("base_class", inline(array(base_route, promoted_route)))
        .distinct()
    )
    return lookup_join(
        links_df.filter(all_not_null(LINK_KEY)), routes_df, "base_class", "left"
    ).select(
        "char_id",
        coalesce("class_name", "base_class").alias("class_name"),
        coalesce("promoted", lit(False)).alias("promoted"),
    )


def reachable_classes(
    links_df: DataFrame, promotions_df: DataFrame, in_order: bool = False
) -> DataFrame:
    """Return the distinct (char_id, class_name) pairs reachable directly or by one promotion."""
    key_cols = ["char_id", "class_name"]
    if not in_order:
        return class_routes(links_df, promotions_df).select(*key_cols).distinct()
    # Deduplicate links first, so the shuffle for the sort can also drop the remaining duplicates.
    routes_df = class_routes(distinct_links(links_df), promotions_df).select(*key_cols)
    return routes_df.repartitionByRange(*key_cols).distinct().orderBy(*key_cols)


def weapons_by_base_class(
    promotions_df: DataFrame, class_weapons_df: DataFrame
) -> DataFrame:
    """Return one row per base_class and reachable weapon_type.

    ``direct`` is true if the weapon is available without a promotion.
    """
    valid_df = class_weapons_df.filter(all_not_null(["class_name", "weapon_type"]))
    direct_df = valid_df.select(
        col("class_name").alias("base_class"), "weapon_type", lit(True).alias("direct")
    )
    promoted_df = (
        valid_df.select(col("class_name").alias("promoted_class"), "weapon_type")
        .join(promotions_df.select(*EDGE_KEY), "promoted_class")
        .select("base_class", "weapon_type", lit(False).alias("direct"))
    )
    grouped = direct_df.unionByName(promoted_df).groupBy("base_class", "weapon_type")
    return materialize_if_small(grouped.agg(bool_or("direct").alias("direct")))


def weapon_routes(
    links_df: DataFrame, promotions_df: DataFrame, class_weapons_df: DataFrame
) -> DataFrame:
    """Return (char_id, weapon_type, direct) per link and reachable weapon, keeping duplicates."""
    weapons_df = weapons_by_base_class(promotions_df, class_weapons_df)
    routes_df = lookup_join(
        links_df.filter(all_not_null(LINK_KEY)), weapons_df, "base_class"
    )
    return routes_df.select("char_id", "weapon_type", "direct")


def count_weapon_users(
    links_df: DataFrame, promotions_df: DataFrame, class_weapons_df: DataFrame
) -> DataFrame:
    """Return the exact distinct character count per usable weapon type, in descending order."""
    return (
        weapon_routes(links_df, promotions_df, class_weapons_df)
        .groupBy("weapon_type")
        .agg(count_distinct("char_id").alias("character_count"))
        .orderBy(desc("character_count"), "weapon_type")
    )
