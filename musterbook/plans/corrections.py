"""Jobs that upsert corrected poll reports and track their revision history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from musterbook.datasets import POLL_ENTRY_KEY, POLL_VOTES, VOTES
from musterbook.functions.columns import all_not_null
from musterbook.operators.revisions import (
    upsert_by_key,
    build_version_history,
    get_upsert_changes,
)
from musterbook.operators.rows import last_per_key
from musterbook.sources.database import Database, Draft, publish_table
from musterbook.sources.tables import read_table
from musterbook.workspace import resolve_output_folder

COMPACTED_TABLE = "settled_votes"
RECENT_TABLE = "recent_votes"
LAST_MERGE_TABLE = "last_merge"
MAX_RECENT_SHARE = 0.1
NUM_GAME_BUCKETS = 16
CORRECTIONS_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

_BUCKET_COLUMN = "game_bucket"
_VALUE_COLUMNS = ("ranking", "votes")
_RECENCY_ORDER = ("reported_at", "row_id")


def _game_bucket() -> Column:
    return pmod(F.hash("game"), lit(NUM_GAME_BUCKETS)).alias(_BUCKET_COLUMN)


def _write_compacted(draft: Draft, entries: DataFrame) -> DataFrame:
    return draft.write(
        COMPACTED_TABLE, entries.select("*", _game_bucket()), _BUCKET_COLUMN
    ).drop(_BUCKET_COLUMN)


def standing_votes(database: Database, near: DataFrame | None = None) -> DataFrame:
    """Read the current state of the votes table, with the latest report for each entry.

    The table is partitioned by a hash of the game. If ``near`` is given, the read is pruned to
    the partitions containing the games in that DataFrame.
    """
    buckets = list(range(NUM_GAME_BUCKETS))
    if near is not None:
        buckets = [
            bucket for (bucket,) in near.select(_game_bucket()).distinct().collect()
        ]
    compacted = (
        database.read(COMPACTED_TABLE)
        .filter(col(_BUCKET_COLUMN).isin(buckets))
        .drop(_BUCKET_COLUMN)
    )
    if RECENT_TABLE not in database:
        return compacted
    return upsert_by_key(
        compacted,
        database.read(RECENT_TABLE).filter(_game_bucket().isin(buckets)),
        POLL_ENTRY_KEY,
    )


def upsert_reports(draft: Draft, reports: DataFrame) -> DataFrame:
    """Upsert reports into the draft's :func:`standing_votes` and return those that were applied.

    The latest ``reported_at`` wins, with ties broken by the highest ``row_id``. Both are stored, so
    stale or duplicate reports are no-ops. ``last_merge`` records the changes made by a merge into
    an existing table.

    Changes accumulate in ``recent_votes``, which overrides ``settled_votes`` on read. To keep writes
    small, ``settled_votes`` is only rewritten once the changes exceed ``MAX_RECENT_SHARE`` of it.
    """
    reports = reports.filter(all_not_null([*POLL_ENTRY_KEY, "reported_at"]))
    reports = reports.select(*POLL_ENTRY_KEY, *_VALUE_COLUMNS, *_RECENCY_ORDER)
    if COMPACTED_TABLE not in draft:
        return _write_compacted(
            draft, last_per_key(reports, POLL_ENTRY_KEY, _RECENCY_ORDER)
        )
    existing = standing_votes(draft, near=reports)
    changes = draft.write(
        LAST_MERGE_TABLE,
        get_upsert_changes(
            existing, reports, POLL_ENTRY_KEY, _RECENCY_ORDER, _VALUE_COLUMNS
        ),
    )
    recent = draft.read(RECENT_TABLE) if RECENT_TABLE in draft else existing.limit(0)
    if (
        recent.count() + changes.count()
        <= MAX_RECENT_SHARE * draft.read(COMPACTED_TABLE).count()
    ):
        draft.write(RECENT_TABLE, upsert_by_key(recent, changes, POLL_ENTRY_KEY))
    else:
        _write_compacted(
            draft, upsert_by_key(standing_votes(draft), changes, POLL_ENTRY_KEY)
        )
        draft.omit(RECENT_TABLE)
    return changes


def merge_reports(reports: DataFrame, target: str) -> Database:
    """Atomically upsert a batch of vote reports into ``target``."""
    draft = Draft(reports.sparkSession, target, amend=True)
    upsert_reports(draft, reports)
    return draft.publish()


def poll_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = CORRECTIONS_CUTOFF,
) -> DataFrame:
    """Load reports before ``cutoff``, upsert the rest, and return entries with their merge action."""
    target = resolve_output_folder(spark, target, "standing-votes")
    reports = read_table(spark, data_dir, "poll_votes")
    initial_load = Draft(spark, target)
    upsert_reports(initial_load, reports.filter(col("reported_at") < cutoff))
    initial_load.publish()
    merged_db = merge_reports(reports.filter(col("reported_at") >= cutoff), target)
    return (
        standing_votes(merged_db)
        .join(
            merged_db.read(LAST_MERGE_TABLE).select(*POLL_ENTRY_KEY, "merge_action"),
            list(POLL_ENTRY_KEY),
            "left",
        )
        .fillna({"merge_action": "unchanged"})
        .drop("row_id")
    )


def poll_revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each entry's ranking and votes, with validity intervals.

    The history is written to ``target`` as ``vote_history``. Raises ``ValueError`` if the poll was
    loaded from CSV files, since those rows have no report timestamps.
    """
    source_db = Database(spark, data_dir)
    if VOTES.name in source_db and POLL_VOTES.name not in source_db:
        raise ValueError(
            f"the votes in {data_dir} have no times, so they have no history"
        )
    reports = read_table(spark, data_dir, "poll_votes")
    history = build_version_history(
        reports, POLL_ENTRY_KEY, "reported_at", "row_id", _VALUE_COLUMNS
    )
    return publish_table(
        history, resolve_output_folder(spark, target, "vote-history"), "vote_history"
    )
