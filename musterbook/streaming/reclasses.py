"""Validate and aggregate streaming reclass links. The roster and catalogs are static inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from musterbook.datasets import RECLASSES
from musterbook.loader import QUARANTINE
from musterbook.operators import validation
from musterbook.operators.membership import LINK_KEY, weapons_by_base_class
from musterbook.operators.rows import union_by_name
from musterbook.sources.database import Draft
from musterbook.sources.tables import read_parent_tables, read_tables
from musterbook.streaming.runner import (
    Pace,
    upsert_counts,
    deduplicate_stream,
    run_stream,
)
from musterbook.workspace import materialize, resolve_output_folder

ACCEPTED = "accepted"
COVERAGE = "weapon_coverage"


def stream_reclass_validation(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Route incoming links to ``reclasses`` or ``quarantine``, and return all with a ``verdict``.

    All declared rules except key uniqueness apply, so duplicate links are validated independently.
    """
    violated_rule = col("rule_name")
    verdict = (
        when(violated_rule.isNull(), ACCEPTED)
        .when(violated_rule == validation.REQUIRED, "missing_value")
        .when(violated_rule == validation.ROW_RULE, "promoted_class")
        .when(col("column_name") == "char_id", "unknown_character")
        .otherwise("unknown_class")
    )
    rules = (validation.REQUIRED, validation.REFERENCE, validation.ROW_RULE)

    def process_batch(draft: Draft, links: DataFrame) -> None:
        parent_tables = read_parent_tables(links.sparkSession, data_dir, RECLASSES)
        validated = validation.with_first_violation(
            links, RECLASSES, parent_tables, rules
        )
        results = materialize(
            validated.select(*links.columns, verdict.alias("verdict"))
        )
        draft.append(
            RECLASSES.name, results.filter(col("verdict") == ACCEPTED).drop("verdict")
        )
        draft.append(QUARANTINE, results.filter(col("verdict") != ACCEPTED))

    links = pace.read(spark, data_dir, "reclasses")
    database = run_stream(
        links, process_batch, resolve_output_folder(spark, target, "links"), pace
    )
    accepted = database.read(RECLASSES.name).withColumn("verdict", lit(ACCEPTED))
    return union_by_name([accepted, database.read(QUARANTINE)])


def stream_weapon_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain exact distinct character counts per weapon type, with and without promotion.

    Stateful deduplication tracks what has been counted, so each batch adds only unseen characters.
    """
    class_weapons = weapons_by_base_class(
        *read_tables(spark, data_dir, "class_promotions", "class_weapons")
    )
    # A weapon usable without promotion counts toward both metrics; each is deduplicated separately.
    metrics = ["character_count", "base_count"]
    applicable_metrics = when(col("direct"), lit(metrics)).otherwise(lit(metrics[:1]))
    deduplicated = deduplicate_stream(
        pace.read(spark, data_dir, "reclasses")
        .dropna(subset=LINK_KEY)
        .join(class_weapons, "base_class")
        .select("weapon_type", "char_id", explode(applicable_metrics).alias("total"))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        count_exprs = [
            count_if(col("total") == metric).alias(metric) for metric in metrics
        ]
        upsert_counts(
            draft,
            COVERAGE,
            batch_df.groupBy("weapon_type").agg(*count_exprs),
            ["weapon_type"],
        )

    output_dir = resolve_output_folder(spark, target, "coverage")
    return run_stream(deduplicated, process_batch, output_dir, pace).read(COVERAGE)
