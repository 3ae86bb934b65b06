"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    regexp_extract_all,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from musterbook.llm.arrays import slice_by_bytes
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordering import MAX_SLICES
from musterbook.workspace import store_sized

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20
SAMPLES_PER_RANGE = 64

BatchFunction = Callable[[pa.Array], Sequence]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a local vocabulary file, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    Operators ship the contents with their tasks, so executors do not need a copy of the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def with_batch_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``input_col`` by an Arrow UDF.

    ``make_batch_fn`` runs once per task. The function it returns receives at most ``batch_bytes``
    of values per call and returns one sequence per output column. Existing columns with the same
    names are replaced. Other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for values in slice_by_bytes(batch, batch_bytes):
                yield pa.StructArray.from_arrays(
                    [*_cast_columns(batch_fn(values), fields)], fields=fields
                )

    result = arrow_udf(evaluate, result_type)(input_col)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*result_type.names).columns
    ]
    # Filters cannot be pushed down through a generator, so they never cause the UDF to run twice.
    return df.select(*passthrough_cols, inline(array(result)))


def _cast_columns(columns: Sequence, fields: Sequence[pa.Field]) -> Iterator[pa.Array]:
    for column, field in zip(columns, fields, strict=True):
        is_arrow = isinstance(column, pa.Array)
        yield column.cast(field.type) if is_arrow else pa.array(column, field.type)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this never sends a whole group to one task. ``df`` is scanned more than once.
    """
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(
        df, store_sized(agg_df if having is None else agg_df.where(having)), keys
    )


def sampling_key(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic value between 0 and 1."""
    return xxhash64(lit(seed), *keys) / 2.0**64 + 0.5


def bounded_sample(
    df: DataFrame, size: int, sample_key: Column, population: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``sample_key``, out of about ``population`` rows.

    Rows are prefiltered by key, so the total task output does not grow with the number of tasks.
    """
    return (
        df.where(sample_key <= 2 * size / max(population, 1))
        .orderBy(sample_key)
        .limit(size)
    )


def compute_range_bounds(
    ids_df: DataFrame, num_ranges: int, population: int
) -> list[int]:
    """Return sorted bounds that split a single ID column into ``num_ranges`` of similar size."""
    num_ranges = min(num_ranges, MAX_SLICES)
    sample_key = sampling_key(0, ids_df.columns[0])
    sample_df = bounded_sample(
        ids_df.dropna(), num_ranges * SAMPLES_PER_RANGE, sample_key, population
    )
    sampled_ids = sorted(row[0] for row in sample_df.collect())
    return sorted(
        {
            sampled_ids[len(sampled_ids) * i // num_ranges]
            for i in range(1, num_ranges)
            if sampled_ids
        }
    )
