"""Declarative table schemas: typed fields, primary keys, foreign keys and row rules."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maximum string lengths, in code points.
MAX_NAME_LENGTH = 64
MAX_DESCRIPTION_LENGTH = 1024

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def validate_identifier(name: str) -> None:
    """Raise ValueError unless ``name`` is valid as both a folder name and a SQL identifier."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and _, and no spaces"
        )


@dataclass(frozen=True)
class Field:
    """A typed column. ``header`` is its CSV header, if different from ``name``."""

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    header: str | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def title(self) -> str:
        return self.header or self.name


def text(name: str, max_length: int = MAX_NAME_LENGTH, required: bool = True) -> Field:
    return Field(name, StringType(), required, max_length)


def integer(name: str, required: bool = True) -> Field:
    return Field(name, IntegerType(), required)


def flag(name: str, required: bool = True) -> Field:
    return Field(name, BooleanType(), required)


def timestamp(name: str, required: bool = True) -> Field:
    return Field(name, TimestampType(), required)


@dataclass(frozen=True)
class ForeignKey:
    """A possibly composite foreign key: ``columns`` must match a parent row's ``parent_columns``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.columns or len(self.columns) != len(self.parent_columns):
            raise ValueError(f"{self.columns} cannot refer to {self.parent_columns}")


@dataclass(frozen=True)
class ExclusiveFlags:
    """Row rule: exactly one of two flags is true."""

    columns: tuple[str, str]
    message: str


@dataclass(frozen=True)
class ParentRule:
    """Row rule: require or forbid a matching parent row whose ``flag`` equals ``value``.

    ``problem`` is the short error code that identifies a violation in reports.
    """

    link: ForeignKey
    flag: str
    value: bool
    must_exist: bool
    problem: str
    message: str

    @property
    def columns(self) -> tuple[str, ...]:
        return self.link.columns


RowRule = ExclusiveFlags | ParentRule


@dataclass(frozen=True)
class SharedRawTable:
    """A raw table, ``name``, that stores the rows of more than one declared table.

    If the discriminator column ``marker`` is set, only rows where it equals ``value`` belong to the
    declared table; otherwise all rows do.
    """

    name: str
    marker: str | None = None
    value: bool = True


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Row rules are applied in declaration order.

    ``file`` is the name of its CSV files, if different from ``name``. The raw Parquet data of a
    ``trusted`` table comes from a database that enforces its constraints, so it is loaded without
    validation. A table with ``deliveries`` always loads from CSV: from the files stored in the
    source table of that name, falling back to the files in the source folder.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    row_rules: tuple[RowRule, ...] = ()
    shared_list: SharedRawTable | None = None
    file: str | None = None
    trusted: bool = False
    deliveries: str | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")
        if not self.key:
            raise ValueError(f"{self.name} needs a key")
        constraints = (*self.foreign_keys, *self.row_rules)
        referenced_columns = set(self.key).union(
            *(constraint.columns for constraint in constraints)
        )
        if unknown_columns := referenced_columns.difference(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        if any(field.name in self.key and not field.required for field in self.fields):
            raise ValueError(f"the key columns of {self.name} must be required")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def source(self) -> str:
        """Name of the raw table that holds this table's rows."""
        return self.shared_list.name if self.shared_list else self.name

    @property
    def kind(self) -> str:
        """File kind (base name or folder name) of this table's CSV files."""
        return self.file or self.name

    @property
    def parents(self) -> set[str]:
        """Names of the tables referenced by this table's foreign keys and row rules."""
        rule_foreign_keys = [
            rule.link for rule in self.row_rules if isinstance(rule, ParentRule)
        ]
        return {
            foreign_key.parent
            for foreign_key in (*self.foreign_keys, *rule_foreign_keys)
        }


@dataclass(frozen=True)
class Dataset:
    """Tables that are loaded and published together, listed in dependency order (parents first)."""

    name: str
    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        names = [table.name for table in self.tables]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name} declares a table twice")
        for position, table in enumerate(self.tables):
            if misordered_parents := table.parents.intersection(names[position:]):
                raise ValueError(
                    f"{', '.join(sorted(misordered_parents))} must come before {table.name}"
                )

    @property
    def outside_parents(self) -> set[str]:
        """Names of the referenced parent tables that are not part of this dataset."""
        parent_names = set().union(*(table.parents for table in self.tables))
        return parent_names.difference(table.name for table in self.tables)

    def with_layout(self, layout: Mapping[str, Mapping]) -> Dataset:
        """Return a copy of the dataset with different CSV file names or headers.

        ``layout`` maps a table's name to its ``file`` and to its ``headers`` by column name, as
        in ``{"votes": {"file": "Ballots", "headers": {"char_id": "Name"}}}``.
        """
        tables = {table.name: table for table in self.tables}
        for name, overrides in layout.items():
            if name not in tables:
                raise ValueError(f"{self.name} has no table {name}")
            headers = overrides.get("headers", {})
            if unknown_columns := set(headers).difference(tables[name].columns):
                raise ValueError(
                    f"{name} has no column {', '.join(sorted(unknown_columns))}"
                )
            fields = tuple(
                replace(f, header=headers.get(f.name)) for f in tables[name].fields
            )
            file = overrides.get("file", tables[name].file)
            tables[name] = replace(tables[name], fields=fields, file=file)
        return replace(self, tables=tuple(tables.values()))

    def generations(self) -> list[list[Table]]:
        """Group the tables into topological levels, each depending only on earlier levels."""
        depth: dict[str, int] = {}
        for table in self.tables:
            depth[table.name] = (
                max((depth.get(name, -1) for name in table.parents), default=-1) + 1
            )
        return [
            [table for table in self.tables if depth[table.name] == level]
            for level in sorted(set(depth.values()))
        ]
