"""Jobs for a new edition of the class and character tables, delivered as CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, struct, when
from pyspark.sql.types import BooleanType

from musterbook import datasets, loader
from musterbook.functions.columns import true_flag_names
from musterbook.functions.projection import (
    LAST_UNPROMOTED_LEVEL,
    PROMOTED_LEVELUPS,
    StatProjection,
)
from musterbook.operators import growth, membership
from musterbook.operators.joins import fan_out_sorted
from musterbook.operators.rows import union_by_name
from musterbook.schema import Dataset, Table
from musterbook.sources.csv_tables import scan_csv, write_csv
from musterbook.sources.database import Database, publish_table
from musterbook.workspace import (
    run_concurrently,
    resolve_output_folder,
    scratch_space,
    repartition_for_compute,
    store_sized,
)

# Display label for each stat, used in report headers.
STAT_LABELS = {
    "hp": "HP",
    "str": "Strength",
    "mag": "Magic",
    "skl": "Skill",
    "spd": "Speed",
    "lck": "Luck",
    "def": "Defense",
    "res": "Resistance",
}
CHANGES_TABLE = "roster_changes"

_READ_BACK_COLUMNS = (
    *(
        "report",
        "char_id",
        "class_name",
        "weapon_type",
        "character_count",
        "base_level",
    ),
    *("class1", "class2", "avg1", "cap1", "avg2", "cap2"),
)
_STORED_TABLES = (datasets.CHARACTER_ROSTER, datasets.RECLASSES, *datasets.STAT_TABLES)
_EDITIONS = (
    Dataset("stored", (datasets.CLASS_CATALOG, *_STORED_TABLES)),
    Dataset(
        "delivered", (datasets.EDITION_CLASSES, *datasets.EDITION_CHARACTER_TABLES)
    ),
)


def get_report_headers(stat: str) -> dict[str, dict[str, str]]:
    """Return an ordered mapping of column names to CSV headers for each report."""
    if stat not in STAT_LABELS:
        raise ValueError(f"unknown stat {stat}; choose from {', '.join(STAT_LABELS)}")
    label = STAT_LABELS[stat]
    growth_headers = {
        "char_id": "Character",
        "start_value": f"Starting {label}",
        "base_level": "Starting Level",
    }
    for stage, tier in enumerate(("Base Class", "Promoted Class"), start=1):
        growth_headers |= {
            f"class{stage}": tier,
            f"steps{stage}": f"Level-Ups ({tier})",
            f"cap{stage}": f"{label} Cap ({tier})",
            f"base{stage}": f"Base {label} ({tier})",
            f"rate{stage}": f"{label} Growth % ({tier})",
            f"avg{stage}": f"Avg. {label} ({tier})",
        }
    return {
        "classes": {"char_id": "Character", "class_name": "Class"},
        "weapons": {"weapon_type": "Weapon Type", "character_count": "Characters"},
        "growth": growth_headers,
    }


def _build_growth_report(database: Database, projection: StatProjection) -> DataFrame:
    """Project every adult start along every class path, sorted by character and then best first."""
    class_stats = database.read("class_stats")
    stats = [projection.stat]
    paths = growth.build_class_paths(
        class_stats, database.read("class_promotions"), stats
    )
    adult_growths = database.read("adult_growths").drop("row_id")
    starts = growth.build_starting_points(
        database.read("adult_starts"), adult_growths, class_stats, stats
    )
    stat_columns = [
        f"{prefix}_{projection.stat}"
        for prefix in ("base", "personal", "growth", "mod")
    ]
    starts = store_sized(
        starts.select("row_id", "char_id", "base_level", *stat_columns)
    )
    sort_keys = [
        -projection.hundredths(2),
        projection.cap(2),
        *growth.PATH_KEY,
        "row_id",
    ]
    return fan_out_sorted(starts, paths, "char_id", sort_keys).withColumns(
        projection.sheet()
    )


def _build_reports(
    database: Database, projection: StatProjection
) -> dict[str, DataFrame]:
    # Loaded links are unique per character and class, which bounds the rows per key. Partitioning
    # by char_id lets duplicate (character, weapon) pairs be aggregated within each partition.
    links = repartition_for_compute(database.read("reclasses"), "char_id")
    promotions = database.read("class_promotions")
    return {
        "classes": membership.reachable_classes(links, promotions, in_order=True),
        "weapons": membership.count_weapon_users(
            links, promotions, database.read("class_weapons")
        ),
        "growth": _build_growth_report(database, projection),
    }


def _read_exported_csv(
    folder: str, report_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    raw_df = scan_csv(report_df.sparkSession, folder, list(headers.values())).toDF(
        *headers
    )
    return raw_df.select(
        *(col(name).cast(report_df.schema[name].dataType) for name in headers)
    )


def roster_files_to_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stat: str = "spd",
    promotion_level: int = LAST_UNPROMOTED_LEVEL,
    promoted_levelups: int = PROMOTED_LEVELUPS,
) -> DataFrame:
    """Load the class and character CSV files, then publish validated tables and CSV reports.

    Writes a single release to ``target`` with the twelve tables, a ``quarantine`` table of rejected
    records, and three reports on the loaded records under ``exports``: ``classes`` (reachable
    classes per character), ``weapons`` (character count per weapon type) and ``growth`` (projected
    ``stat`` for every adult start and class path). Returns the main columns of all three reports,
    read back from the exported files.
    """
    headers = get_report_headers(stat)
    folder = resolve_output_folder(spark, target, "edition")
    draft = loader.draft_database(spark, datasets.EDITION, source, folder)

    def write_report(name: str) -> None:
        write_csv(
            reports[name].select(*headers[name]),
            draft.reserve_export(name),
            headers[name],
        )

    with scratch_space(spark):
        reports = _build_reports(
            draft, StatProjection(stat, promotion_level, promoted_levelups)
        )
        run_concurrently(spark, write_report, reports)
    database = draft.publish()
    return union_by_name(
        _read_exported_csv(*database.folders(name), df, headers[name]).withColumn(
            "report", lit(name)
        )
        for name, df in reports.items()
    ).select(*_READ_BACK_COLUMNS)


def _diff_tables(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return the keys that differ between two table versions. Unique keys rule out join skew."""
    value_columns = [name for name in table.columns if name not in table.key]
    old_df, new_df = (
        df.select(*table.key, struct(lit(True), *value_columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    changed_flags = {
        name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in value_columns
    }
    changed_columns = (
        array_join(true_flag_names(changed_flags), ",") if value_columns else lit("")
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    other_key_columns = [
        col(field.name).cast("int" if field.data_type == BooleanType() else "string")
        for field in table.fields
        if field.name in table.key and field.name != "char_id"
    ]
    return (
        old_df.join(new_df, list(table.key), "full")
        .filter(change_kind.isNotNull())
        .select(
            lit(table.kind).alias("kind"),
            "char_id",
            concat_ws(",", *other_key_columns).alias("key_rest"),
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns)
            .otherwise("")
            .alias("changed_columns"),
        )
    )


def roster_refresh_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Preview a reload: return the character rows the delivered files would add, remove or change.

    The stored tables and the files are validated against the same rules, and only valid rows are
    compared. Each row is identified by ``kind``, ``char_id`` and its remaining key columns. The
    diff is written to ``target`` as ``roster_changes``; ``source`` is not modified.
    """
    folder = resolve_output_folder(spark, target, "refresh-preview")
    with scratch_space(spark):
        old_tables, new_tables = run_concurrently(
            spark, lambda dataset: loader.sound_rows(spark, dataset, source), _EDITIONS
        )
        changes = union_by_name(
            _diff_tables(old_tables[table.name], new_tables[table.name], table)
            for table in datasets.EDITION_CHARACTER_TABLES
        )
        return publish_table(changes, folder, CHANGES_TABLE)
