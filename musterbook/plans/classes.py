"""Reports on the classes and weapons available to characters."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    nullif,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from musterbook.datasets import ROUTES, WEAPON_RANKS
from musterbook.operators import membership
from musterbook.operators.components import connected_components
from musterbook.operators.joins import fan_out, lookup_join, materialize_if_small
from musterbook.operators.rows import first_per_key, union_by_name, unpivot
from musterbook.operators.set_cover import greedy_set_cover
from musterbook.plans.inputs import characters
from musterbook.sources.database import publish_table
from musterbook.sources.tables import read_table, read_tables
from musterbook.workspace import materialize, resolve_output_folder

# Each HyperLogLog sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14

_CLASS_INPUTS = ("reclasses", "class_promotions")
_WEAPON_INPUTS = (*_CLASS_INPUTS, "class_weapons")


def class_access_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes reachable directly or by one promotion, sorted by character and class."""
    reclasses, promotions = read_tables(spark, data_dir, *_CLASS_INPUTS)
    return membership.reachable_classes(reclasses, promotions, in_order=True)


def weapon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters who can use each weapon type via a reachable class, highest first."""
    return membership.count_weapon_users(*read_tables(spark, data_dir, *_WEAPON_INPUTS))


def route_weapon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users of each weapon type per story route, before and after promotion.

    Weapon types with no users in a route get zero counts, so that coverage gaps are visible.
    """
    roster = characters(spark, data_dir, *ROUTES)
    weapon_access = membership.weapon_routes(
        *read_tables(spark, data_dir, *_WEAPON_INPUTS)
    )
    users = weapon_access.groupBy("char_id", "weapon_type").agg(
        bool_or("direct").alias("direct")
    )
    is_direct = col("direct")
    user_counts = (
        users.join(roster, "char_id")
        .groupBy("weapon_type")
        .agg(
            *(
                count_if(col(route) & is_direct).alias(f"base_{route}")
                for route in ROUTES
            ),
            *(count_if(route).alias(f"all_{route}") for route in ROUTES),
        )
    )
    route_sizes = roster.agg(
        struct(*(count_if(route).alias(route) for route in ROUTES))
    ).scalar()
    coverage = (
        read_table(spark, data_dir, "weapon_types")
        .join(user_counts, "weapon_type", "left")
        .fillna(0)
        .withColumn("route_sizes", route_sizes)
    )
    metrics_by_route = {
        route: {
            "base_users": col(f"base_{route}"),
            "all_users": col(f"all_{route}"),
            "user_share": try_divide(f"all_{route}", f"route_sizes.{route}"),
        }
        for route in ROUTES
    }
    return unpivot(coverage, ["weapon_type"], "route", metrics_by_route).select(
        "route", "weapon_type", "base_users", "all_users", "user_share"
    )


def best_weapon_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's best attainable rank per weapon type and a class that grants it."""
    reclasses, promotions, weapons = read_tables(spark, data_dir, *_WEAPON_INPUTS)
    grade = nullif(array_position(lit(list(WEAPON_RANKS)), col("max_rank")), lit(0))
    class_ranks = first_per_key(weapons, ["class_name", "weapon_type"]).select(
        "class_name", "weapon_type", "max_rank", grade.alias("grade")
    )
    best = F.min(
        when(col("grade").isNotNull(), struct("grade", "class_name", "max_rank"))
    )
    return (
        lookup_join(
            membership.reachable_classes(reclasses, promotions),
            class_ranks,
            "class_name",
        )
        .groupBy("char_id", "weapon_type")
        .agg(
            count("*").alias("classes"),
            best["max_rank"].alias("best_rank"),
            best["class_name"].alias("best_class"),
        )
    )


def approx_weapon_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate, for each pair of weapon types, how many characters can use at least one of them.

    One HyperLogLog sketch per type is written to ``target`` as ``weapon_summaries``. Estimates
    come from merging the sketches, so other combinations do not require rescanning the characters.
    """
    weapon_access = membership.weapon_routes(
        *read_tables(spark, data_dir, *_WEAPON_INPUTS)
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("char_id"), HLL_PRECISION).alias("summary")
    sketches = publish_table(
        weapon_access.groupBy("weapon_type").agg(sketch),
        resolve_output_folder(spark, target, "weapon-summaries"),
        "weapon_summaries",
    )
    right_sketches = sketches.toDF("weapon2", "summary2")
    pairs = fan_out(
        sketches.toDF("weapon1", "summary1"), right_sketches.select("weapon2")
    )
    estimate = hll_sketch_estimate(hll_union("summary1", "summary2"))
    return (
        pairs.filter(col("weapon1") <= col("weapon2"))
        .join(right_sketches, "weapon2")
        .select("weapon1", "weapon2", estimate.alias("character_estimate"))
    )


def character_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one record per character with sorted arrays of classes, weapons and start chapters.

    The records are written to ``target`` as ``character_profiles``.
    """
    reclasses, promotions, weapons, starts = read_tables(
        spark, data_dir, *_WEAPON_INPUTS, "character_starts"
    )
    attributes = {
        "classes": membership.class_routes(reclasses, promotions).select(
            "char_id", "class_name"
        ),
        "weapons": membership.weapon_routes(reclasses, promotions, weapons).drop(
            "direct"
        ),
        "chapters": starts.select("char_id", "chapter"),
    }
    attribute_arrays = (
        union_by_name(df.toDF("char_id", name) for name, df in attributes.items())
        .groupBy("char_id")
        .agg(*(sort_array(collect_set(name)).alias(name) for name in attributes))
    )
    profiles = (
        characters(spark, data_dir, "english_name", "class_name")
        .withColumnRenamed("class_name", "start_class")
        .join(attribute_arrays, "char_id", "left")
        .withColumns({name: coalesce(name, array()) for name in attributes})
    )
    return publish_table(
        profiles, resolve_output_folder(spark, target, "profiles"), "character_profiles"
    )


def _get_catalog_families(catalog: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each catalog class as ``base_class`` with the name and size of its family.

    A family is a connected component of the promotion graph, named after the class that sorts first.
    """
    class_names = catalog.select("class_name")
    edges = promotions
    for endpoint in membership.EDGE_KEY:
        edges = edges.join(class_names.toDF(endpoint), endpoint, "left_semi")
    components = connected_components(edges, *membership.EDGE_KEY).toDF(
        "class_name", "component"
    )
    members = class_names.join(components, "class_name", "left").select(
        col("class_name").alias("base_class"),
        coalesce("component", "class_name").alias("component"),
    )
    families = members.groupBy("component").agg(
        F.min("base_class").alias("family"), count("*").alias("family_classes")
    )
    return materialize_if_small(members.join(families, "component").drop("component"))


def class_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class families (classes connected by promotions) each character can access."""
    reclasses, promotions, catalog = read_tables(
        spark, data_dir, *_CLASS_INPUTS, "class_catalog"
    )
    families = _get_catalog_families(catalog, promotions)
    family_access = materialize(
        lookup_join(membership.distinct_links(reclasses), families, "base_class")
        .groupBy("char_id", "family", "family_classes")
        .agg(count("*").alias("held_classes"))
    )
    character_counts = family_access.groupBy("family").agg(
        count("*").alias("family_characters")
    )
    with_counts = lookup_join(
        family_access, materialize_if_small(character_counts), "family"
    )
    return with_counts.select(*family_access.columns, "family_characters")


def class_cover_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a greedy set cover of the characters by catalog class, highest coverage first."""
    reclasses, promotions, catalog = read_tables(
        spark, data_dir, *_CLASS_INPUTS, "class_catalog"
    )
    class_access = membership.class_routes(reclasses, promotions)
    catalog_access = lookup_join(
        class_access, catalog.select("class_name"), "class_name", "left_semi"
    )
    return greedy_set_cover(catalog_access, "char_id", "class_name")


def frequent_class_sets(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    min_characters: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of two or more base classes, with one basket per character.

    ``lift`` is the ratio of a set's observed support to its expected support if classes were
    assigned independently.
    """
    reclasses = materialize(
        membership.distinct_links(read_table(spark, data_dir, "reclasses"))
    )
    num_characters = reclasses.select("char_id").distinct().count()
    min_count = max(
        math.ceil(Fraction(str(min_share)) * num_characters), min_characters, 1
    )
    class_shares = materialize_if_small(
        reclasses.groupBy("base_class")
        .count()
        .filter(col("count") >= min_count)
        .select("base_class", try_divide("count", lit(num_characters)).alias("share"))
    )
    # Infrequent classes cannot be in a frequent itemset, and pruning them bounds the basket size.
    baskets = materialize(
        lookup_join(reclasses, class_shares, "base_class", "left_semi")
        .groupBy("char_id")
        .agg(collect_list("base_class").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    exploded_itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter((size("items") > 1) & (col("freq") >= min_count))
        .withColumn("base_class", explode("items"))
    )
    return (
        lookup_join(exploded_itemsets, class_shares, "base_class")
        .groupBy("items", "freq")
        .agg(product("share").alias("expected_share"))
        .select(
            array_join(sort_array("items"), "|").alias("class_set"),
            size("items").alias("set_size"),
            col("freq").alias("characters"),
            (col("freq") / num_characters / col("expected_share")).alias("lift"),
        )
    )
