"""Publish multiple tables atomically.

Spark has no multi-table transactions, so a job writes to a new directory and commits by creating
a small numbered release manifest that lists the directories of every table::

    <root>/releases/0000000002.json
    <root>/data/<draft>/<table>/part-...
    <root>/exports/<name>/part-...

Readers use the latest release. If a job fails, the previous release remains readable, and data is
never overwritten. Exports serve consumers that do not read manifests, so publishing moves them to
a fixed path and archives the previous versions under ``data``. Only one writer may run at a time.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.operators.rows import union_by_name
from musterbook.schema import validate_identifier
from musterbook.sources import files

MERGE_PERIOD = 16


def _release_path(root: str, number: int) -> str:
    return f"{root}/releases/{number:010d}.json"


def _find_latest_release(spark: SparkSession, root: str) -> int:
    """Return the latest release number, or 0 if there are no releases.

    Release numbers are contiguous, so an exponential search needs only a few existence checks.
    """
    latest, step = 0, 1
    while files.exists(spark, _release_path(root, step)):
        latest, step = step, 2 * step
    while step := step // 2:
        latest += step * files.exists(spark, _release_path(root, latest + step))
    return latest


class Database:
    """A snapshot of ``root``, pinned to the latest release at construction time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.number = _find_latest_release(spark, self.root)
        self.notes: dict = {}
        self._outputs: dict[str, dict] = {}
        if self.number:
            manifest = json.loads(
                files.read_text(spark, _release_path(self.root, self.number))
            )
            self.notes = manifest["notes"]
            self._outputs = manifest["outputs"]

    def __contains__(self, name: str) -> bool:
        return name in self._outputs

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables and other outputs."""
        return sorted(self._outputs)

    @property
    def tables(self) -> list[str]:
        return [name for name, output in self._outputs.items() if "schema" in output]

    def folders(self, name: str) -> list[str]:
        """Return an output's directories. A table that was appended to can have several."""
        if name not in self:
            raise ValueError(f"{self.root} holds nothing named {name!r}")
        return [f"{self.root}/{folder}" for folder in self._outputs[name]["folders"]]

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self.folders(name))

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        if "schema" not in self._outputs[name]:
            raise ValueError(f"{name!r} is not a table; its files are in {folders[0]}")
        schema = StructType.fromJson(self._outputs[name]["schema"])
        reader = self.spark.read.schema(schema)
        patterns = map(files.literal_pattern, folders)
        if not self._outputs[name].get("partitioned"):
            return reader.parquet(*patterns)
        return union_by_name(reader.parquet(pattern) for pattern in patterns).select(
            *schema.names
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old releases and abandoned drafts, for cleanup."""
        referenced = {folder for name in self.names for folder in self.folders(name)}
        all_folders = (
            f"{self.root}/data/{draft}/{name}"
            for draft in files.list_names(self.spark, f"{self.root}/data")
            for name in files.list_names(self.spark, f"{self.root}/data/{draft}")
        )
        return [folder for folder in all_folders if folder not in referenced]


class Draft(Database):
    """The next release of ``root``, invisible to readers until :meth:`publish`.

    By default a draft starts empty and replaces the entire database. With ``amend``, it starts
    from the current release and preserves any outputs it does not rewrite.
    """

    def __init__(self, spark: SparkSession, root: str, amend: bool = False):
        super().__init__(spark, root)
        self.number += 1
        self.own_folder = files.ManagedFolder(
            spark, f"{self.root}/data", f"{self.number:010d}"
        )
        self._exports: dict[str, str] = {}
        self._earlier_exports = {
            n for n in self.names if self.folders(n) == [self._fixed_path(n)]
        }
        if not amend:
            self.notes, self._outputs = {}, {}

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table.

        Setting ``partition_by`` enables partition pruning for filters on that column.
        """
        df.write.parquet(self.reserve(name), partitionBy=partition_by)
        schema = df.schema.jsonValue()
        self._outputs[name].update(
            schema=schema, writes=1, partitioned=bool(partition_by)
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append ``df`` to a table.

        Tiered compaction keeps streams from accumulating small files: every 16th write merges in
        the previous 15, every 256th also merges in the 15 compacted directories, and so on.
        """
        if name not in self:
            self.write(name, df, partition_by)
            return
        previous = self._outputs[name]
        num_retained = len(previous["folders"])
        counter = previous["writes"] + 1
        while counter % MERGE_PERIOD == 0:
            num_retained = num_retained - (MERGE_PERIOD - 1)
            counter = counter // MERGE_PERIOD
        if folders_to_compact := self.folders(name)[num_retained:]:
            df = df.unionByName(self._scan(name, folders_to_compact))
        self.write(name, df, partition_by)
        folders = previous["folders"][:num_retained] + self._outputs[name]["folders"]
        self._outputs[name].update(folders=folders, writes=previous["writes"] + 1)

    def reserve(self, name: str) -> str:
        """Reserve a new directory for a non-table output, such as a model, and return its path."""
        validate_identifier(name)
        self._outputs[name] = {"folders": [f"data/{self.own_folder.name}/{name}"]}
        return self.folders(name)[0]

    def reserve_export(self, name: str) -> str:
        """Reserve a staging directory that is moved to ``exports/<name>`` on publish."""
        self._exports[name] = self.reserve(name)
        self._outputs[name] = {"folders": [f"exports/{name}"]}
        return self._exports[name]

    def omit(self, name: str) -> None:
        """Exclude an output from this release, keeping its files for readers of older releases."""
        self._outputs.pop(name, None)

    def publish(self) -> Database:
        """Commit this release, making it visible to readers.

        Fails if another writer has already committed the same release number.
        """
        manifest = {
            "number": self.number,
            "notes": self.notes,
            "outputs": self._outputs,
        }
        files.create_text_file(
            self.spark, _release_path(self.root, self.number), json.dumps(manifest)
        )
        for name in self._earlier_exports.difference(self._outputs).union(
            self._exports
        ):
            if files.exists(self.spark, export_path := self._fixed_path(name)):
                files.move(
                    self.spark, export_path, f"{self.own_folder.path}/replaced-{name}"
                )
            if name in self._exports:
                files.move(self.spark, self._exports[name], export_path)
        return Database(self.spark, self.root)

    def _fixed_path(self, export_name: str) -> str:
        return f"{self.root}/exports/{export_name}"


class RetentionPolicy:
    """Deletes superseded table versions for a job that publishes many releases.

    Only directories written by this job's drafts are deleted, once none of its last
    ``num_releases`` releases references them. Use :meth:`Database.unused_folders` to list
    directories left by previous runs.
    """

    def __init__(self, num_releases: int):
        if num_releases < 1:
            raise ValueError("at least the current release must be kept")
        self._recent: deque[set[str]] = deque(maxlen=num_releases)
        self._written: list[files.ManagedFolder] = []

    def after_publishing(self, draft: Draft) -> None:
        self._recent.append(
            {folder for name in draft.names for folder in draft.folders(name)}
        )
        referenced = set().union(*self._recent)
        candidates = [*self._written, draft.own_folder]
        self._written = [
            folder for folder in candidates if not folder.remove(sparing=referenced)
        ]


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace one table in a database, preserving the others, and return the stored table."""
    draft = Draft(df.sparkSession, root, amend=True)
    draft.write(name, df)
    return draft.publish().read(name)
