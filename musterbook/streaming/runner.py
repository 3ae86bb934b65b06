"""Write a stream to a database with exactly-once semantics, one release per micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from musterbook.operators.rows import create_small_df
from musterbook.session import temporary_settings
from musterbook.sources import files
from musterbook.sources.database import Database, Draft, RetentionPolicy
from musterbook.sources.tables import stream_table
from musterbook.workspace import runs_in_one_process, scratch_space, task_count

_LAST_BATCH = "last_batch"
_STREAM_ID = "stream_id"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchUpdate = Callable[[Draft, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and retention options for a streaming job.

    Without ``interval``, the job processes the available files and returns; a rerun on the same
    target resumes from the checkpoint. With one, such as '30 seconds', it runs until stopped.

    A batch reads ``files_per_batch`` files if set, otherwise about ``bytes_per_batch`` bytes. With
    ``keep_releases``, a run deletes the tables it wrote once they are that many releases old.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    bytes_per_batch: int = 4 << 30
    keep_releases: int | None = None

    @classmethod
    def parse(cls, text: str) -> Pace:
        """Parse an interval and settings, e.g. '30 seconds,files_per_batch=9,keep_releases=2'."""
        parts = [part.strip().partition("=") for part in text.split(",")]
        settings = {name: int(value) for name, is_setting, value in parts if is_setting}
        if unknown := set(settings).difference(vars(cls())):
            raise ValueError(f"a pace has no setting {', '.join(sorted(unknown))}")
        intervals = [name for name, is_setting, _ in parts if not is_setting]
        return cls(**{"interval": intervals[0] if intervals else None, **settings})

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        if self.files_per_batch:
            return stream_table(
                spark, data_dir, table, maxFilesPerTrigger=self.files_per_batch
            )
        return stream_table(
            spark, data_dir, table, maxBytesPerTrigger=self.bytes_per_batch
        )


class ProgressMismatch(ValueError):
    """Raised when a target's tables are inconsistent with its ``progress`` checkpoint folder."""

    def __init__(self, target: str, problem: str):
        super().__init__(
            f"{target}/progress {problem}; restore both or use a new target"
        )


def _read_stream_id(spark: SparkSession, target: str) -> str | None:
    metadata_path = f"{target}/progress/metadata"
    if not files.exists(spark, metadata_path):
        return None
    return json.loads(files.read_text(spark, metadata_path))["id"]


def _validate_checkpoint(database: Database) -> None:
    """Check that the checkpoint matches the tables, as batch IDs are specific to a checkpoint."""
    spark, target = database.spark, database.root

    def get_latest_batch_id(log_name: str) -> int:
        file_names = files.list_names(spark, f"{target}/progress/{log_name}")
        return max(map(int, filter(str.isdigit, file_names)), default=-1)

    if _LAST_BATCH not in database.notes:
        if get_latest_batch_id("commits") >= 0:
            raise ProgressMismatch(target, "records batches whose tables are gone")
    elif database.notes.get(_STREAM_ID, "") != _read_stream_id(spark, target):
        raise ProgressMismatch(target, "is missing or belongs to another stream")
    elif get_latest_batch_id("offsets") < database.notes[_LAST_BATCH]:
        raise ProgressMismatch(target, "is older than the tables")


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    # Each state store adds overhead to every batch, so use only one per task.
    settings = {"spark.sql.shuffle.partitions": str(task_count(spark))}
    if not runs_in_one_process(spark):
        # State is never evicted, so keep it off the JVM heap on a cluster.
        settings[_STATE_STORE] = spark.conf.get(_STATE_STORE, _ROCKSDB)
    return settings


def run_stream(
    stream_df: DataFrame,
    update_fn: BatchUpdate,
    target: str,
    pace: Pace,
    stateless: bool = False,
) -> Database:
    """Apply ``update_fn`` to ``target`` for each micro-batch of ``stream_df``.

    A batch's tables and its ID are published atomically. If the job stops before publishing, the
    batch is reprocessed from the previous release; if it stops after, the replay is skipped. Raises
    :class:`ProgressMismatch` before starting if the tables and checkpoint are inconsistent.

    Set ``stateless`` for a stream that only filters and projects to skip a full scan of each batch.
    """
    spark = stream_df.sparkSession
    _validate_checkpoint(Database(spark, target))
    retention = RetentionPolicy(pace.keep_releases) if pace.keep_releases else None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            draft = Draft(batch_df.sparkSession, target, amend=True)
            creates_tables = batch_id == 0 and not draft.names
            if stateless:
                needs_update = creates_tables or not batch_df.isEmpty()
            else:
                # Consume the whole batch, even on replay, so that Spark commits the stream state.
                needs_update = batch_df.count() > 0 or creates_tables
            # Publish the first batch even if empty, to record which stream owns the tables.
            if (needs_update or batch_id == 0) and batch_id > draft.notes.get(
                _LAST_BATCH, -1
            ):
                if needs_update:
                    with scratch_space(batch_df.sparkSession):
                        update_fn(draft, batch_df)
                draft.notes.update(
                    {_LAST_BATCH: batch_id, _STREAM_ID: _read_stream_id(spark, target)}
                )
                draft.publish()
                if retention:
                    retention.after_publishing(draft)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with temporary_settings(spark, _state_store_settings(spark)):
        query = writer.option("checkpointLocation", f"{target}/progress").start()
    query.awaitTermination()
    if (database := Database(spark, target)).names:
        return database
    empty_draft = Draft(spark, target)
    update_fn(empty_draft, create_small_df(spark, [], stream_df.schema))
    return empty_draft.publish()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all copies of a row to one task. An aggregation combines them
    map-side, and the batch timestamp, which is stable across replays, identifies the new rows.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert_counts(
    draft: Draft, table: str, increments_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's counts to the stored counts for the same keys, inserting any new keys."""
    combined_df = (
        increments_df.unionByName(draft.read(table))
        if table in draft
        else increments_df
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    ]
    draft.write(table, combined_df.groupBy(*keys).agg(*sum_exprs))
