"""Incrementally update the poll tables as files and reports arrive.

These jobs use no watermarks, because reports can arrive days late and none may be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from musterbook.datasets import POLL_ENTRY_KEY, VOTES
from musterbook.functions.columns import all_not_null, argmax_by_score
from musterbook.loader import QUARANTINE, describe_rejects
from musterbook.operators.joins import skew_join, find_hot_keys, lookup_join
from musterbook.operators.rows import union_by_name
from musterbook.operators.validation import with_first_violation
from musterbook.plans.corrections import standing_votes, upsert_reports
from musterbook.sources.database import Draft
from musterbook.sources.deliveries import RECORD_ORDER
from musterbook.sources.intake import csv_intakes
from musterbook.streaming.runner import Pace, run_stream
from musterbook.workspace import resolve_output_folder, store_sized

VOTE_RECORDS = "vote_records"
STANDINGS = "standings"
MATCHES = "matches"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_WEEK = 7 * 24 * _MICROS_PER_HOUR


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append valid records from incoming vote files to ``vote_records``.

    Invalid records and unusable files go to ``quarantine``. Key constraints are not checked.
    """

    def process_batch(draft: Draft, deliveries: DataFrame) -> None:
        intake = csv_intakes(deliveries, [VOTES])[VOTES]
        validated = with_first_violation(intake.rows, VOTES, {})
        is_valid = col("rule_name").isNull()
        valid_records = validated.filter(is_valid).select(
            *RECORD_ORDER, "sent_at", *VOTES.columns
        )
        draft.append(VOTE_RECORDS, valid_records)
        draft.append(
            QUARANTINE, describe_rejects(validated.filter(~is_valid), VOTES, intake)
        )

    vote_files = pace.read(spark, data_dir, "csv_files").filter(
        col("kind") == VOTES.name
    )
    return run_stream(
        vote_files, process_batch, resolve_output_folder(spark, target, "ingest"), pace
    ).read(VOTE_RECORDS)


def _aggregate_standings(entries: DataFrame) -> DataFrame:
    return entries.groupBy("game").agg(
        count("*").alias("entries"),
        F.sum("votes").alias("total_votes"),
        argmax_by_score("char_id", "votes").alias("leader"),
        F.max("votes").alias("leader_votes"),
        F.max("reported_at").alias("last_reported_at"),
    )


def stream_poll_standings(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the current report for each entry, and the totals and leader for each game.

    A correction can lower the leader's votes, so each game affected by a batch is fully recomputed.
    """

    def process_batch(draft: Draft, reports: DataFrame) -> None:
        changed = upsert_reports(draft, reports)
        if STANDINGS in draft:
            affected_games = store_sized(changed.select("game").distinct())
            entries = standing_votes(draft, near=affected_games)
            recomputed = _aggregate_standings(
                lookup_join(entries, affected_games, "game", "left_semi")
            )
            unchanged = draft.read(STANDINGS).join(affected_games, "game", "left_anti")
            draft.write(STANDINGS, recomputed.unionByName(unchanged))
        else:
            draft.write(STANDINGS, _aggregate_standings(standing_votes(draft)))

    reports = pace.read(spark, data_dir, "poll_votes").filter(col("votes").isNotNull())
    output_dir = resolve_output_folder(spark, target, "standings")
    return run_stream(reports, process_batch, output_dir, pace).read(STANDINGS)


def _join_vote_and_gender_reports(
    votes: DataFrame,
    gender: DataFrame,
    tolerance_micros: int,
    history: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join vote and gender reports for the same entry that are at most ``tolerance_micros`` apart.

    ``history`` holds earlier vote and gender reports, which are joined to the new reports but not
    to each other. The join key includes a time bucket twice as wide as the tolerance, so rows of a
    frequently reported entry are compared only with rows that are close in time.
    """

    def time_bucket(offset_micros: int) -> Column:
        shifted = col("micros") + offset_micros
        return shifted - pmod(shifted, lit(2 * tolerance_micros))

    join_keys = [*POLL_ENTRY_KEY, "period"]

    def prepare_votes(reports: DataFrame) -> tuple[DataFrame, list[int]]:
        bucketed = reports.withColumn("period", time_bucket(0)).withColumnRenamed(
            "micros", "vote_micros"
        )
        return bucketed, find_hot_keys(bucketed, join_keys)

    def prepare_gender(reports: DataFrame) -> tuple[DataFrame, list[int]]:
        candidate_buckets = explode(
            array(time_bucket(-tolerance_micros), time_bucket(tolerance_micros))
        )
        bucketed = reports.withColumn("period", candidate_buckets)
        return bucketed, find_hot_keys(bucketed, join_keys)

    # Each set of new reports is used in two joins, so detect its hot keys once and reuse them.
    new_votes = prepare_votes(votes)
    new_gender = prepare_gender(gender)
    join_inputs = [(new_votes, new_gender)]
    if history:
        past_votes, past_gender = history
        join_inputs += [
            (new_votes, prepare_gender(past_gender)),
            (prepare_votes(past_votes), new_gender),
        ]
    return union_by_name(
        skew_join(left, right, join_keys, (left_hot_keys, right_hot_keys))
        .filter(F.abs(col("vote_micros") - col("micros")) <= tolerance_micros)
        .select(
            "vote_row_id",
            "gender_row_id",
            *POLL_ENTRY_KEY,
            "ranking",
            "votes",
            "is_male",
            "is_female",
        )
        for (left, left_hot_keys), (right, right_hot_keys) in join_inputs
    )


def stream_poll_gender_join(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    hours: int = 72,
) -> DataFrame:
    """Append to ``matches`` all vote/gender report pairs for an entry at most ``hours`` apart.

    Reports can never be evicted, so history is kept in tables instead of the state store. These
    tables are partitioned by week, and each batch reads only the partitions it could match.
    """
    tolerance_micros = hours * _MICROS_PER_HOUR

    def read_report_stream(table_name: str, id_column: str) -> DataFrame:
        return (
            pace.read(spark, data_dir, table_name)
            .filter(all_not_null([*POLL_ENTRY_KEY, "reported_at"]))
            .withColumn("micros", unix_micros("reported_at"))
            .withColumnRenamed("row_id", id_column)
            .drop("reported_at")
        )

    votes = read_report_stream("poll_votes", "vote_row_id")
    gender = read_report_stream("poll_gender", "gender_row_id")

    def week_index(offset_micros: int = 0) -> Column:
        return floor((col("micros") + offset_micros) / _MICROS_PER_WEEK).alias("week")

    def process_batch(draft: Draft, reports: DataFrame) -> None:
        new_votes = reports.filter(col("vote_row_id").isNotNull()).select(
            *votes.columns
        )
        new_gender = reports.filter(col("gender_row_id").isNotNull()).select(
            *gender.columns
        )
        history = None
        if MATCHES in draft:
            weeks = reports.select(
                explode(
                    sequence(
                        week_index(-tolerance_micros), week_index(tolerance_micros)
                    )
                )
            )
            partition_filter = col("week").isin(
                [week for (week,) in weeks.distinct().collect()]
            )
            history = tuple(
                draft.read(name).filter(partition_filter)
                for name in ("seen_votes", "seen_gender")
            )
        draft.append(
            MATCHES,
            _join_vote_and_gender_reports(
                new_votes, new_gender, tolerance_micros, history
            ),
        )
        draft.append("seen_votes", new_votes.select("*", week_index()), "week")
        draft.append("seen_gender", new_gender.select("*", week_index()), "week")

    output_dir = resolve_output_folder(spark, target, "matches")
    return run_stream(
        union_by_name([votes, gender]), process_batch, output_dir, pace, stateless=True
    ).read(MATCHES)
