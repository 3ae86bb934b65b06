"""Window functions over groups that are too large for one task.

A standard window sends each group to a single task, and a poll has only two cohorts. This module
range-partitions the sort order into slices of similar size. Each function is evaluated within each
slice, then combined with a value carried over from other slices of the same group. The range
boundaries are literals in the query plan, so slice assignment is deterministic on task retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.columns import to_lossless_json, array_literal_from_json
from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize, store_sized, task_count

SLICES_PER_TASK = 2
MAX_SLICES = 16_384
KEYS_PER_CUT = 24

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function decomposed into four steps so that it can be evaluated across slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _add_carry(local: Column, carried: Column) -> Column:
    return local.cast("long") + coalesce(carried, lit(0))


def row_number() -> SlicedFunction:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return SlicedFunction(
        F.row_number().over, lambda _: count("*"), _sum_preceding_slices, _add_carry
    )


def conditional_row_number(flag: str) -> SlicedFunction:
    """Return the 1-based row number among the group's rows where ``flag`` is true, else null."""

    def within(window: WindowSpec) -> Column:
        running_count = count_if(flag).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return when(col(flag), running_count)

    return SlicedFunction(
        within, lambda _: count_if(flag), _sum_preceding_slices, _add_carry
    )


def running_sum(column: str) -> SlicedFunction:
    """Return the cumulative sum of a non-null integer column, including the current row."""
    return SlicedFunction(
        lambda window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda _: F.sum(column),
        _sum_preceding_slices,
        _add_carry,
    )


def lag_struct(*columns: str) -> SlicedFunction:
    """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
    value = struct(*columns)
    return SlicedFunction(
        lag(value).over,
        lambda sort_key: max_by(value, sort_key),
        lambda last_value, slices: lag(last_value).over(slices),
        coalesce,
    )


def lead_struct(*columns: str) -> SlicedFunction:
    """Return a struct of ``columns`` from the next row, or null for a group's last row."""
    value = struct(*columns)
    return SlicedFunction(
        lead(value).over,
        lambda sort_key: min_by(value, sort_key),
        lambda first_value, slices: lead(first_value).over(slices),
        coalesce,
    )


def last_non_null_before(column: str) -> SlicedFunction:
    """Return the last non-null value of ``column`` in preceding rows, or null if there is none."""

    def last_non_null(value: Column | str, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return SlicedFunction(
        lambda window: last_non_null(column, window),
        lambda sort_key: max_by(column, when(col(column).isNotNull(), sort_key)),
        last_non_null,
        coalesce,
    )


def nulls_last_sort_keys(value: Column) -> list[Column]:
    """Return sort keys that order ``value`` ascending with nulls last."""
    return [value.isNull(), value]


def _as_struct(columns: Sequence[Column | str]) -> Column:
    fields = [col(field) if isinstance(field, str) else field for field in columns]
    return struct(*(field.alias(f"part{index}") for index, field in enumerate(fields)))


def with_count_below(
    df: DataFrame, name: str, key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the number of ``boundaries`` that are less than ``key``.

    ``boundaries`` are JSON-encoded values of the key's type, in ascending order. The binary search
    uses one projection per step, which keeps it within whole-stage codegen.
    """
    search_df = df.withColumns({"_key": key, name: lit(0)})
    key_type = search_df.schema["_key"].dataType
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = array_literal_from_json(
            boundaries[2**power - 1 :: 2 ** (power + 1)], key_type
        )
        upper_half = when(get(midpoints, col(name)) < col("_key"), 1).otherwise(0)
        search_df = search_df.withColumn(name, 2 * col(name) + upper_half)
    # The explode blocks predicate pushdown, which would double a filter's size at every step.
    return search_df.withColumn(name, explode(array(name))).drop("_key")


class RangePartitionedWindow:
    """An ordered window whose groups are range-partitioned into slices.

    ``order`` is ascending with nulls first (negate a number to sort descending) and must be unique
    within a group. Range boundaries are sampled from the distinct keys of ``like``. Results are
    exact for any boundaries, so ``like`` can be a cheaper proxy, such as the source table.
    """

    def __init__(
        self, like: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ):
        self._groups = list(group_cols)
        self._order = list(order)
        self._key = _as_struct([*group_cols, *order])
        self._group_hash = xxhash64(lit(0), *group_cols)
        keys_df = like.select(
            self._key.alias("key"), self._group_hash.alias("group_hash")
        )
        self._cuts = _choose_range_boundaries(keys_df)

    def compute(
        self, df: DataFrame, keep_slices: bool = False, **functions: SlicedFunction
    ) -> DataFrame:
        """Add one column per named window function to ``df``.

        Each slice is one partition, so the result is sorted by group and order. With
        ``keep_slices``, it can be passed to this method again without another shuffle.
        """
        sliced_df = partitioned_df = df
        if _SLICE not in df.columns:
            sliced_df = with_count_below(
                df, _SLICE, self._key, [boundary.key for boundary in self._cuts]
            )
            partitioned_df = sliced_df.repartitionById(len(self._cuts) + 1, _SLICE)
        # Without group columns, all slices belong to one group.
        group = _as_struct(self._groups or [col(_SLICE) >= 0])
        window = Window.partitionBy(_SLICE, *self._groups).orderBy(*self._order)
        local_df = partitioned_df.withColumns(
            {name: f.within(window) for name, f in functions.items()}
        )
        # Only groups containing a boundary span slices, so this has at most two rows per boundary.
        carried_df = broadcast(self._carried(sliced_df, group, functions))
        joined_df = local_df.withColumn("_group", group).join(
            carried_df, ["_group", _SLICE], "left"
        )
        result_cols = [
            function.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, function in functions.items()
        ]
        return joined_df.select(
            *(sliced_df if keep_slices else df.drop(_SLICE)).columns, *result_cols
        )

    def _carried(
        self, sliced_df: DataFrame, group: Column, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        summaries_df = (
            sliced_df.filter(
                self._group_hash.isin(
                    sorted({boundary.group_hash for boundary in self._cuts})
                )
            )
            .groupBy(group.alias("_group"), _SLICE)
            .agg(*(f.summarize(self._key).alias(name) for name, f in functions.items()))
        )
        slice_window = Window.partitionBy("_group").orderBy(_SLICE)
        carry_cols = [
            function.carry(col(name), slice_window).alias(f"_carried_{name}")
            for name, function in functions.items()
        ]
        return summaries_df.select("_group", _SLICE, *carry_cols)


def _choose_range_boundaries(keys_df: DataFrame) -> list[Row]:
    """Return fewer than ``MAX_SLICES`` evenly spaced distinct keys, as JSON in ascending order."""
    num_slices = min(SLICES_PER_TASK * task_count(keys_df.sparkSession), MAX_SLICES)
    sample_size = num_slices * KEYS_PER_CUT
    # Sampling by hash gives every key the same probability, regardless of its frequency.
    normalized_hash = xxhash64("key") / 2.0**64 + 0.5
    sampled_keys = (
        keys_df.filter(normalized_hash <= sample_size / max(keys_df.count(), 1))
        .distinct()
        .orderBy("key")
        .limit(2 * sample_size)
        .select(to_lossless_json(col("key")).alias("key"), "group_hash")
        .collect()
    )
    stride = len(sampled_keys) // num_slices + 1
    return sampled_keys[stride - 1 :: stride]


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    like: DataFrame | None = None,
    subsets: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``; see :class:`RangePartitionedWindow`.

    Without ``like``, ``df`` is materialized and the range boundaries are sampled from it.

    ``subsets`` names boolean columns. If given, each subset is instead numbered separately, in
    ``<subset>_<name>``. A row that belongs to several subsets is still sorted only once.
    """
    if like is None:
        df = like = materialize(df)
    functions = {
        f"{flag}_{name}": conditional_row_number(flag) for flag in subsets
    } or {name: row_number()}
    return RangePartitionedWindow(like, group_cols, order).compute(df, **functions)


def _value_position_ranges(
    df: DataFrame, group_cols: Sequence[str], value: str, order: Column
) -> DataFrame:
    """Return the first and last position of each distinct value within its sorted group."""
    counts_df = materialize(
        df.groupBy(*group_cols, value).agg(count("*").alias("_ties"))
    )
    cumulative_df = RangePartitionedWindow(counts_df, group_cols, [order]).compute(
        counts_df, last_place=running_sum("_ties")
    )
    first_place = col("last_place") - col("_ties") + 1
    return cumulative_df.select(
        *group_cols, value, first_place.alias("first_place"), "last_place"
    )


def with_rank_range(df: DataFrame, score: str) -> DataFrame:
    """Add the range of ranks shared by rows with the same ``score``, highest score first.

    ``first_place`` is 1 plus the number of rows with a higher score, and ``last_place`` is the
    number with an equal or higher score. Scores must be non-null integers; only distinct scores
    are sorted.
    """
    ranks_df = _value_position_ranges(df, [], score, bitwise_not(score))
    return lookup_join(df, store_sized(ranks_df), score)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the exact median of a non-null numeric column for each group.

    For an even number of rows, this is the mean of the two middle values.
    """
    positions_df = _value_position_ranges(df, group_cols, value, col(value))
    sizes_df = store_sized(df.groupBy(*group_cols).agg(count("*").alias("_size")))
    group_size = col("_size")
    is_middle = (2 * col("last_place") >= group_size) & (
        2 * (col("first_place") - 1) <= group_size
    )
    middle_df = lookup_join(positions_df, sizes_df, group_cols).filter(is_middle)
    return middle_df.groupBy(*group_cols).agg(avg(value).alias(name))
