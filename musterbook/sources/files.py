"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without a scheme, host or trailing slash."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that readers outside the JVM resolve to the same location."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_paths(df: DataFrame) -> DataFrame:
    """Return one ``path`` row per input file that Spark listed for ``df``, even empty files."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory to ``destination``, which must not already exist."""
    fs, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {destination}")


class ManagedFolder:
    """A uniquely named directory under ``parent``, owned exclusively by this object.

    The library never deletes anything outside these directories.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self, sparing: Collection[str] = ()) -> bool:
        """Delete the directory, except for entries whose paths are in ``sparing``.

        Return whether the directory itself was deleted.
        """
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        if not any(path.startswith(f"{self.path}/") for path in sparing):
            fs.delete(hadoop_path, True)
            return True
        for entry in fs.listStatus(hadoop_path):
            if f"{self.path}/{entry.getPath().getName()}" not in sparing:
                fs.delete(entry.getPath(), True)
        return False
