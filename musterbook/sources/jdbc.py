"""Load validated tables into a relational database that enforces their declared constraints."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from musterbook.schema import Dataset, Table
from musterbook.sources.dialects import Dialect, dialect_of
from musterbook.workspace import run_concurrently, runs_in_one_process

SETTINGS_PREFIX = "spark.musterbook.jdbc."
ROWS_PER_BATCH = 10_000
ROWS_PER_CHUNK = 500_000
_CHUNK_COLUMN = "chunk_no"
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Connection:
    """Database connection settings. ``properties`` holds credentials and other JDBC options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        return dialect_of(self.url)


def get_configured_connection(spark: SparkSession) -> Connection | None:
    """Return the connection configured by ``spark.musterbook.jdbc.url``, or None if it is unset.

    Other settings with that prefix, such as ``user`` and ``password``, become JDBC properties.
    """
    properties = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    url = properties.pop("url", None)
    return Connection(url, properties) if url else None


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Connection]:
    """Create an empty in-memory Derby database and drop it on exit. Requires local mode."""
    if not runs_in_one_process(spark):
        raise ValueError(
            f"executors cannot see an in-process database; set {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Connection(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby signals a successful drop by raising an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


class _Transaction:
    """Runs SQL statements that Spark's JDBC writer cannot issue, over a single connection."""

    def __init__(self, jdbc_conn):
        self._handle = jdbc_conn
        self._catalog = jdbc_conn.getMetaData()

    def stored(self, name: str) -> str:
        """Normalize ``name`` to the case the database uses for unquoted identifiers."""
        if self._catalog.storesUpperCaseIdentifiers():
            return name.upper()
        return name.lower() if self._catalog.storesLowerCaseIdentifiers() else name

    def execute(self, sql: str) -> None:
        statement = self._handle.createStatement()
        try:
            statement.execute(sql)
        finally:
            statement.close()

    def count_rows(self, name: str) -> int:
        statement = self._handle.createStatement()
        try:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {name}")
            result_set.next()
            return result_set.getLong(1)
        finally:
            statement.close()

    def has_table(self, name: str) -> bool:
        result_set = self._catalog.getTables(
            self._handle.getCatalog(), self._handle.getSchema(), self.stored(name), None
        )
        exists = False
        while result_set.next():
            exists = exists or result_set.getString("TABLE_NAME") == self.stored(name)
        result_set.close()
        return exists

    def drop_if_present(self, name: str) -> None:
        if self.has_table(name):
            self.execute(f"DROP TABLE {name}")


@contextmanager
def _transaction(spark: SparkSession, connection: Connection) -> Iterator[_Transaction]:
    java = spark._jvm.java
    properties = java.util.Properties()
    for name, value in connection.properties.items():
        properties.setProperty(name, value)
    jdbc_conn = java.sql.DriverManager.getConnection(connection.url, properties)
    jdbc_conn.setAutoCommit(False)
    try:
        yield _Transaction(jdbc_conn)
        jdbc_conn.commit()
    finally:
        jdbc_conn.rollback()
        jdbc_conn.close()


def _write_staging_table(
    df: DataFrame, table: Table, name: str, num_chunks: int, connection: Connection
) -> None:
    """Write ``df`` from the executors to a staging table with no keys, then index it by chunk."""
    spark = df.sparkSession
    with _transaction(spark, connection) as txn:
        column_defs = ", ".join(map(connection.dialect.column_definition, table.fields))
        txn.execute(
            f"CREATE TABLE {name} ({column_defs}, {_CHUNK_COLUMN} INTEGER NOT NULL)"
        )
    chunk_id = pmod(F.hash(*table.key), lit(num_chunks)).alias(_CHUNK_COLUMN)
    writer = df.select(*table.columns, chunk_id).write.options(
        batchsize=ROWS_PER_BATCH, numPartitions=connection.max_connections
    )
    writer.jdbc(connection.url, name, "append", dict(connection.properties))
    with _transaction(spark, connection) as txn:
        txn.execute(f"CREATE INDEX {name}_chunks ON {name} ({_CHUNK_COLUMN})")


def _load_table(
    df: DataFrame,
    table: Table,
    suffix: str,
    connection: Connection,
    rows_per_chunk: int,
) -> None:
    spark = df.sparkSession
    staging_table = f"{table.name}{suffix}_staged"
    num_chunks = max(math.ceil(df.count() / rows_per_chunk), 1)
    _write_staging_table(df, table, staging_table, num_chunks, connection)
    columns = ", ".join(table.columns)
    dedup_exprs = connection.dialect.compared_values(table)

    def copy_chunks(first_chunk: int) -> None:
        for chunk_id in range(first_chunk, num_chunks, connection.max_connections):
            dedup_query = f"SELECT DISTINCT {dedup_exprs} FROM {staging_table} WHERE {_CHUNK_COLUMN} = {chunk_id}"
            with _transaction(spark, connection) as txn:
                txn.execute(
                    f"INSERT INTO {table.name}{suffix} ({columns})"
                    f" SELECT {columns} FROM ({dedup_query}) staged"
                )

    run_concurrently(
        spark, copy_chunks, range(min(num_chunks, connection.max_connections))
    )


def deliver(
    spark: SparkSession,
    dataset: Dataset,
    dfs_by_table: Mapping[str, DataFrame],
    connection: Connection,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> None:
    """Replace the dataset's tables in the database with ``dfs_by_table``, keyed by table name.

    Executors write in parallel to staging tables with no key constraints, so a task retry can at
    worst insert duplicates. The staged rows are then deduplicated into new tables with keys, parent
    tables first, using one small transaction per chunk across several connections. The new tables
    are swapped in only after all are loaded, so a failed load leaves the old tables untouched.
    """
    suffix = f"_{uuid.uuid4().hex[:8]}"
    transaction = partial(_transaction, spark, connection)
    try:
        for table in dataset.tables:
            with transaction() as txn:
                txn.execute(connection.dialect.create_statement(table, dataset, suffix))
            _load_table(
                dfs_by_table[table.name], table, suffix, connection, rows_per_chunk
            )
        with transaction() as txn:
            existing_tables = [
                table.name for table in dataset.tables if txn.has_table(table.name)
            ]
            for statement in connection.dialect.swap_statements(
                dataset, suffix, existing_tables
            ):
                txn.execute(statement)
    finally:
        with transaction() as txn:
            for table in reversed(dataset.tables):
                txn.drop_if_present(f"{table.name}{suffix}_staged")
                txn.drop_if_present(f"{table.name}{suffix}")


def build_partition_predicates(
    table: Table, dialect: Dialect, num_rows: int, num_partitions: int
) -> list[str]:
    """Build predicates that split a table of ``num_rows`` rows into evenly sized key ranges."""

    def compare_key(offset: int, strict_op: str, last_op: str) -> str:
        """Build a lexicographic ``last_op`` comparison with the key of the row at ``offset``."""
        bounds = [
            (name, dialect.key_value_at(table, name, offset)) for name in table.key
        ]
        condition = f" {last_op} ".join(bounds[-1])
        for name, bound in reversed(bounds[:-1]):
            condition = f"{name} {strict_op}= {bound} AND ({name} {strict_op} {bound} OR {condition})"
        return condition

    def build_range_predicate(start: int, stop: int) -> str:
        conditions = [compare_key(start, ">", ">=")] * (start > 0) + [
            compare_key(stop, "<", "<")
        ] * (stop < num_rows)
        return " AND ".join(conditions) or "1 = 1"

    start_offsets = sorted(
        {num_rows * i // num_partitions for i in range(num_partitions)}
    )
    return [
        build_range_predicate(start, stop)
        for start, stop in pairwise([*start_offsets, num_rows])
    ]


def read_jdbc_table(
    spark: SparkSession, table: Table, connection: Connection
) -> DataFrame:
    """Read a loaded table over JDBC, partitioning its rows evenly across connections."""
    with _transaction(spark, connection) as txn:
        num_rows = txn.count_rows(table.name)
    df = spark.read.jdbc(
        connection.url,
        table.name,
        predicates=build_partition_predicates(
            table, connection.dialect, num_rows, connection.max_connections
        ),
        properties=dict(connection.properties),
    )
    return df.select(
        *(col(c.name).cast(c.data_type).alias(c.name) for c in table.fields)
    )
