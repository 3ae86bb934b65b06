"""Small general-purpose column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    from_json,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

# The default JSON format truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in columns)


def array_literal(items: Iterable[str | int], item_type: str = "string") -> Column:
    """Build an array literal. Unlike ``F.lit``, this avoids a JVM call per element."""
    return from_json(lit(json.dumps(list(items))), f"array<{item_type}>")


def to_lossless_json(struct: Column) -> Column:
    """Serialize a struct to JSON that round-trips through :func:`array_literal_from_json`."""
    return to_json(struct, _LOSSLESS_JSON_OPTIONS)


def array_literal_from_json(json_items: Sequence[str], item_type: DataType) -> Column:
    """Build an array literal from structs serialized by :func:`to_lossless_json`."""
    return from_json(
        lit(f"[{','.join(json_items)}]"), ArrayType(item_type), _LOSSLESS_JSON_OPTIONS
    )


def true_flag_names(flags: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in flags.items()))
    )


def argmax_by_score(name_col: str, score_col: str) -> Column:
    """Aggregate to the name with the highest non-null integer score; the lowest name wins ties."""
    # The bitwise complement reverses the order of integers and, unlike negation, cannot overflow.
    sort_key = F.struct(bitwise_not(score_col), col(name_col).alias("name"))
    return F.min(when(col(score_col).isNotNull(), sort_key))["name"]
