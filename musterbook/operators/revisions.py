"""Upsert records into a keyed table and build its version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from musterbook.operators.joins import fits_broadcast
from musterbook.operators.ordering import (
    RangePartitionedWindow,
    lead_struct,
    lag_struct,
    row_number,
)
from musterbook.operators.rows import last_per_key
from musterbook.workspace import materialize


def get_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest source row per key, if the key is new or the row is newer than the target's.

    Recency is determined by ``order_by``. ``merge_action`` is 'inserted' for a new key, 'updated'
    if any of ``value_cols`` differs from the target row, and otherwise 'unchanged'. Rows that were
    already merged are never returned again, so replays are idempotent.
    """
    latest_df = last_per_key(source_df, keys, order_by)
    if fits_broadcast(source_df.select(*keys)):
        # For a small batch, a broadcast semi join filters the target during the scan, avoiding a
        # shuffle of the full table.
        target_df = target_df.join(source_df.select(*keys), list(keys), "left_semi")
    existing_df = target_df.select(
        *keys, struct(*order_by).alias("_since"), struct(*value_cols).alias("_held")
    )
    is_new = col("_since").isNull()
    action = (
        when(is_new, "inserted")
        .when(struct(*value_cols) == col("_held"), "unchanged")
        .otherwise("updated")
    )
    return (
        latest_df.join(existing_df, list(keys), "left")
        .filter(is_new | (struct(*order_by) > col("_since")))
        .select(*source_df.columns, action.alias("merge_action"))
    )


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing matching keys and inserting new ones."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return updates_df.select(*target_df.columns).unionByName(unchanged_df)


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one version.

    Returns ``keys``, version_no, ``value_cols``, valid_from and valid_to, which is null for the
    current version. Rows with the same key and time are deduplicated, keeping the last to arrive.
    Rows with a null key or time are ignored.
    """
    deduped_df = last_per_key(df, [*keys, time_col], [arrival_col])
    deduped_df = materialize(deduped_df.select(*keys, time_col, *value_cols))
    window = RangePartitionedWindow(deduped_df, keys, [time_col])
    lagged_df = window.compute(
        deduped_df, keep_slices=True, before=lag_struct(*value_cols)
    )
    changes_df = lagged_df.filter(~struct(*value_cols).eqNullSafe(col("before"))).drop(
        "before"
    )
    return window.compute(
        changes_df, version_no=row_number(), successor=lead_struct(time_col)
    ).select(
        *keys,
        col("version_no").cast("int"),
        *value_cols,
        col(time_col).alias("valid_from"),
        col("successor")[time_col].alias("valid_to"),
    )
