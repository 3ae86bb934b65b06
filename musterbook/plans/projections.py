"""Project characters' stats along two-stage class paths.

The formulas are defined in ``functions.projection``. A *start* is one row of character_starts; a
character who joins more than once has several, and each is projected independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct, when

from musterbook.datasets import (
    ADULT_GROWTHS,
    ADULT_STARTS,
    CHILD_GROWTHS,
    CHILD_STARTS,
    CLASS_CATALOG,
    CLASS_PROMOTIONS,
    RECLASSES,
    STATS,
)
from musterbook.functions import odds
from musterbook.functions.projection import (
    LAST_UNPROMOTED_LEVEL,
    PROMOTED_LEVELUPS,
    StatProjection,
    from_hundredths,
)
from musterbook.operators import growth
from musterbook.operators.growth import PATH_KEY
from musterbook.operators.joins import compute_per_distinct, fan_out, lookup_join
from musterbook.operators.ordering import (
    RangePartitionedWindow,
    nulls_last_sort_keys,
    with_row_number,
    lag_struct,
)
from musterbook.operators.pareto import pareto_front
from musterbook.operators.rows import first_per_key, top_n_per_group, unpivot
from musterbook.plans.inputs import characters, read_growth_rates
from musterbook.sources.tables import read_declared, read_table
from musterbook.workspace import repartition_for_compute


class GrowthTables:
    """Loads starting points and class paths from a data directory for the selected ``stats``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, stats: Sequence[str] = STATS
    ):
        if unknown := set(stats).difference(STATS):
            raise ValueError(
                f"unknown stat {', '.join(unknown)}; choose from {', '.join(STATS)}"
            )
        self.stats = stats
        self.read = partial(read_declared, spark, data_dir)
        self.catalog = self.read(CLASS_CATALOG)

    @cached_property
    def paths(self) -> DataFrame:
        return growth.build_class_paths(
            self.catalog, self.read(CLASS_PROMOTIONS), self.stats
        )

    @cached_property
    def held(self) -> DataFrame:
        """Each character's held classes, used for eligibility by ``growth.join_eligible_paths``."""
        return growth.held_classes(self.read(RECLASSES), self.paths)

    def adults(self, *attribute_dfs: DataFrame) -> DataFrame:
        """Return one starting point per adult start, joined to ``attribute_dfs`` on char_id."""
        return self._points(
            self.read(ADULT_STARTS), self.read(ADULT_GROWTHS), *attribute_dfs
        )

    def children(self, *attribute_dfs: DataFrame) -> DataFrame:
        """Return one starting point per child from its first rows. Children have no cap modifiers."""
        starts = first_per_key(self.read(CHILD_STARTS), ["char_id"])
        return self._points(starts, self.read(CHILD_GROWTHS), *attribute_dfs)

    def adults_on_own_paths(self) -> DataFrame:
        return growth.join_eligible_paths(self.adults(self.held), self.paths)

    def _points(
        self, starts: DataFrame, growths: DataFrame, *attribute_dfs: DataFrame
    ) -> DataFrame:
        # Combine all per-character attributes first so that the starts are joined only once.
        attributes = first_per_key(growths, ["char_id"]).drop("row_id")
        for df in attribute_dfs:
            attributes = attributes.join(df, "char_id")
        unused_stats = [stat for stat in STATS if stat not in self.stats]
        unused_cols = [
            f"{prefix}_{stat}"
            for prefix in ("base", "growth", "mod")
            for stat in unused_stats
        ]
        starts = starts.withColumnRenamed("row_id", "start_id").drop(*unused_cols)
        return growth.build_starting_points(
            starts, attributes.drop(*unused_cols), self.catalog, self.stats
        )


def growth_projection(
    spark: SparkSession,
    data_dir: str,
    stat: str = "lck",
    promotion_level: int = LAST_UNPROMOTED_LEVEL,
    promoted_levelups: int = PROMOTED_LEVELUPS,
) -> DataFrame:
    """Project one stat for every adult start along every path, ranking each start's paths.

    The best path comes first. All paths are included, even if the character has no reclass link to
    the path's base class.
    """
    tables = GrowthTables(spark, data_dir, [stat])
    starting_points = repartition_for_compute(tables.adults(), "start_id")
    projection = StatProjection(stat, promotion_level, promoted_levelups)
    ranked = growth.cross_join_ranked_paths(
        starting_points, tables.read(ADULT_STARTS), tables.paths, projection
    )
    projection_cols = projection.sheet()
    return ranked.withColumns(projection_cols).select(
        "start_id", "char_id", *PATH_KEY, *projection_cols, "place"
    )


def character_growth_sheet(
    spark: SparkSession,
    data_dir: str,
    character: str = "Orsivane",
    promotion_level: int = LAST_UNPROMOTED_LEVEL,
    promoted_levelups: int = PROMOTED_LEVELUPS,
) -> DataFrame:
    """Rank one adult's paths for each stat across all of its starts, sorted by stat and rank."""
    tables = GrowthTables(spark, data_dir)
    starting_points = tables.adults().filter(col("char_id") == character)
    cols_by_stat = {
        stat: StatProjection(stat, promotion_level, promoted_levelups).sheet()
        for stat in STATS
    }
    start_paths = fan_out(
        repartition_for_compute(starting_points, "start_id"), tables.paths
    )
    unpivoted = unpivot(start_paths, ["start_id", *PATH_KEY], "stat", cols_by_stat)
    sort_keys = [
        *nulls_last_sort_keys(-col("avg2")),
        *nulls_last_sort_keys(col("cap2")),
        *PATH_KEY,
        "start_id",
    ]
    ranked = with_row_number(unpivoted, ["stat"], sort_keys, "place")
    return ranked.select(
        "stat", *unpivoted.drop("stat").columns, col("place").cast("int")
    )


def best_reachable_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best eligible path for each adult start and stat."""
    tables = GrowthTables(spark, data_dir)
    best_paths = growth.select_best_eligible_paths(
        tables.adults(tables.held), tables.paths, STATS
    )
    final_avg = from_hundredths(col("hundredths")).alias("avg2")
    return best_paths.select(
        "start_id", "char_id", "stat", *PATH_KEY, final_avg, "cap2"
    )


def promoted_class_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top adults per promoted class and stat, by best final value on an eligible path."""
    start_paths = GrowthTables(spark, data_dir).adults_on_own_paths()
    group_keys = ["promoted_class", "char_id"]
    max_stats = (
        start_paths.withColumnRenamed("class2", "promoted_class")
        .groupBy(*group_keys)
        .agg(*(F.max(StatProjection(stat).hundredths(2)).alias(stat) for stat in STATS))
        .unpivot(group_keys, list(STATS), "stat", "best")
        .filter(col("best").isNotNull())
    )
    leaders = top_n_per_group(
        max_stats, ["promoted_class", "stat"], [desc("best"), "char_id"], places
    )
    best_avg = from_hundredths(col("best")).alias("best_avg2")
    return leaders.select("promoted_class", "stat", "place", "char_id", best_avg)


def _unpivot_stats(
    df: DataFrame, id_cols: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Unpivot the ``<prefix>_<stat>`` columns into ``<prefix>_any`` and a ``stat`` column."""
    cols_by_stat = {
        stat: {f"{prefix}_any": col(f"{prefix}_{stat}") for prefix in prefixes}
        for stat in STATS
    }
    return unpivot(df, id_cols, "stat", cols_by_stat)


def cap_overflow_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adult starts whose projections exceed the caps, per path and stat.

    Starts with the same four inputs for a stat have identical projections, so they are aggregated
    before the join to the paths. The join cost then scales with the number of distinct inputs
    rather than the number of starts.
    """
    tables = GrowthTables(spark, data_dir)
    starting_points = tables.adults()
    stat_inputs = _unpivot_stats(
        starting_points, ["base_level"], ["personal", "growth", "mod"]
    ).dropna()
    input_counts = stat_inputs.groupBy(*stat_inputs.columns).agg(
        count("*").alias("starts")
    )
    class_prefixes = [
        f"{class_col}_{name}"
        for class_col in PATH_KEY
        for name in ("base", "growth", "max")
    ]
    paths = _unpivot_stats(tables.paths, PATH_KEY, class_prefixes)
    projection = StatProjection("any")
    start_count = col("starts")

    def count_over_cap(stage: int) -> Column:
        exceeds_cap = projection.hundredths(stage) > projection.cap(stage) * 100
        return F.sum(when(exceeds_cap, start_count).otherwise(0)).alias(
            f"over_cap{stage}"
        )

    weighted_mean = (
        F.sum(projection.hundredths(2).cast("double") * start_count)
        / F.sum(start_count)
        / 100
    )
    return (
        lookup_join(
            repartition_for_compute(input_counts, *stat_inputs.columns), paths, "stat"
        )
        .groupBy(*PATH_KEY, "stat")
        .agg(
            F.sum(start_count).alias("starts"),
            count_over_cap(1),
            count_over_cap(2),
            weighted_mean.alias("mean_avg2"),
        )
    )


def child_growth_projection(
    spark: SparkSession, data_dir: str, stat: str = "mag"
) -> DataFrame:
    """Project one stat for every child along each of its eligible paths."""
    tables = GrowthTables(spark, data_dir, [stat])
    projection = StatProjection(stat)
    projection_cols = []
    for stage in (1, 2):
        projection_cols.append(projection.average(stage).alias(f"avg{stage}"))
        projection_cols.append(projection.cap(stage).cast("int").alias(f"cap{stage}"))
    start_paths = growth.join_eligible_paths(tables.children(tables.held), tables.paths)
    return start_paths.select("char_id", *PATH_KEY, *projection_cols)


def cap_reach_probability(
    spark: SparkSession, data_dir: str, stat: str = "spd"
) -> DataFrame:
    """Compute the probability of reaching the final cap for each adult start and eligible path."""
    projection = StatProjection(stat)
    input_cols = {
        "needed_gains": projection.cap(2) - projection.base(2),
        "levels1": projection.steps(1),
        "levels2": projection.steps(2),
        "rate1": projection.rate(1),
        "rate2": projection.rate(2),
    }
    key_cols = ["start_id", "char_id", *PATH_KEY]
    start_paths = GrowthTables(spark, data_dir, [stat]).adults_on_own_paths()
    inputs_df = start_paths.withColumns(input_cols).select(*key_cols, *input_cols)
    output_cols = {"probability": expr(odds.two_stage_probability(*input_cols))}
    return compute_per_distinct(inputs_df, list(input_cols), output_cols).select(
        *key_cols, "needed_gains", *output_cols
    )


def rejoin_stat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected stat gains between an adult's consecutive starts in one class."""
    partition_cols = ["char_id", "class_name"]
    value_cols = ["base_level", *(f"base_{stat}" for stat in STATS)]
    rates = struct(*(col(f"growth_{stat}").cast("long").alias(stat) for stat in STATS))
    starts = read_declared(spark, data_dir, ADULT_STARTS).select(
        "row_id", *partition_cols, *value_cols
    )
    unique_starts = first_per_key(starts, [*partition_cols, "base_level"]).drop(
        "row_id"
    )
    with_previous = (
        RangePartitionedWindow(starts, partition_cols, ["base_level"])
        .compute(unique_starts, earlier=lag_struct(*value_cols))
        .filter(col("earlier").isNotNull())
    )
    growths = first_per_key(read_declared(spark, data_dir, ADULT_GROWTHS), ["char_id"])
    catalog = read_table(spark, data_dir, "class_catalog")
    personal_rates = growths.select("char_id", rates.alias("own"))
    with_rates = lookup_join(with_previous, personal_rates, "char_id", like=starts)
    with_rates = lookup_join(
        with_rates, catalog.select("class_name", rates.alias("of_class")), "class_name"
    )
    level_cols = {
        "from_level": col("earlier.base_level"),
        "to_level": col("base_level"),
    }
    levelups = col("to_level").cast("long") - col("from_level")

    def build_gain_columns(stat: str) -> dict[str, Column]:
        actual = col(f"base_{stat}").cast("long") - col(f"earlier.base_{stat}")
        expected = (col("own")[stat] + col("of_class")[stat]) * levelups
        return {
            "actual_gain": actual,
            "expected_gain": from_hundredths(expected),
            "gap": from_hundredths(actual * 100 - expected),
        }

    cols_by_stat = {stat: build_gain_columns(stat) for stat in STATS}
    return unpivot(
        with_rates.withColumns(level_cols),
        [*partition_cols, *level_cols],
        "stat",
        cols_by_stat,
    )


def growth_pareto_front(
    spark: SparkSession,
    data_dir: str,
    stats: Sequence[str] = ("str", "spd", "def", "res"),
) -> DataFrame:
    """Return the characters whose growth rates in ``stats`` are Pareto-optimal within their class."""
    rate_cols = [f"growth_{stat}" for stat in stats]
    roster = characters(spark, data_dir, "class_name").filter(
        col("class_name").isNotNull()
    )
    with_rates = roster.join(read_growth_rates(spark, data_dir, rate_cols), "char_id")
    return pareto_front(with_rates, "class_name", rate_cols)
