"""Score and count streaming level-up probability requests, deduplicating redelivered ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when, window

from musterbook.functions.columns import all_not_null
from musterbook.plans.levelups import (
    REQUEST_PARAM_COLUMNS,
    stage_is_valid,
    with_probability,
)
from musterbook.sources.database import Draft
from musterbook.streaming.runner import (
    Pace,
    upsert_counts,
    deduplicate_stream,
    run_stream,
)
from musterbook.workspace import resolve_output_folder

ANSWERS = "answers"
DEMAND = "request_windows"


def stream_levelup_scoring(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append one row per request to ``answers`` with its probability or why it cannot be scored."""
    status = (
        when(~all_not_null(REQUEST_PARAM_COLUMNS), "missing")
        .when(stage_is_valid(1) & stage_is_valid(2), "scored")
        .otherwise("out_of_range")
    )

    def process_batch(draft: Draft, requests: DataFrame) -> None:
        scored = with_probability(requests, like=requests).withColumn("status", status)
        draft.append(
            ANSWERS, scored.select("request_id", "asked_at", "status", "probability")
        )

    requests = pace.read(spark, data_dir, "levelup_requests")
    deduplicated = deduplicate_stream(
        requests.select("request_id", "asked_at", *REQUEST_PARAM_COLUMNS)
    )
    return run_stream(
        deduplicated,
        process_batch,
        resolve_output_folder(spark, target, "answers"),
        pace,
    ).read(ANSWERS)


def stream_request_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Maintain request counts per stat over sliding event-time windows aligned to UTC.

    A request is impossible if its target gains exceed its total level-ups. Late requests are still
    counted in the windows that contain their event time.
    """

    def process_batch(draft: Draft, requests: DataFrame) -> None:
        counts = requests.groupBy(window("asked_at", length, slide), "stat").agg(
            count("*").alias("requests"),
            count_if("impossible").alias("impossible_requests"),
        )
        increments = counts.select(
            col("window.start").alias("window_start"), *counts.columns[1:]
        )
        upsert_counts(draft, DEMAND, increments, ["window_start", "stat"])

    is_impossible = col("target_gains") > col("levels1").cast("long") + col("levels2")
    deduplicated = deduplicate_stream(
        pace.read(spark, data_dir, "levelup_requests")
        .filter(all_not_null(["asked_at", "stat"]))
        .select("request_id", "asked_at", "stat", is_impossible.alias("impossible"))
    )
    return run_stream(
        deduplicated,
        process_batch,
        resolve_output_folder(spark, target, "demand"),
        pace,
    ).read(DEMAND)
