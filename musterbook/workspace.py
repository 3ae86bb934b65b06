"""Utilities for storing intermediate results and controlling job parallelism."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from musterbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_TASKS = 8
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="musterbook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return ``target`` if given, otherwise a unique path in the shared folder."""
    return target or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store_sized(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that the planner has accurate size statistics.

    Use this for a derived lookup table that is usually, but not always, small enough to broadcast.
    """
    parent = _scratch_folder.get() or get_shared_folder(rows.sparkSession)
    folder = f"{parent}/lookup-{uuid.uuid4().hex}"
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.literal_pattern(folder)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, on exit, every table that :func:`store_sized` wrote inside the ``with`` block.

    Yields a function that stores a result in the enclosing scope, exempting it from this cleanup.
    """
    outer_context = copy_context()
    folder = files.ManagedFolder(spark, get_shared_folder(spark), "scratch")
    token = _scratch_folder.set(folder.path)
    try:
        yield lambda rows: outer_context.copy().run(store_sized, rows)
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    parallelism = max(spark.sparkContext.defaultParallelism, MIN_TASKS)
    if runs_in_one_process(spark):
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows across all tasks before work that is expensive relative to the data size.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs of independent items concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
