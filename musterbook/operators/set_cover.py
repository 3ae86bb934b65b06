"""Greedy set cover that makes multiple picks per pass over the data.

The standard algorithm scans the data once per pick. Here each pass verifies a predicted sequence of
picks: for each position in the sequence, it counts the members first covered there, by option.
Those counts give every option's exact marginal gain for as long as the prediction is correct, plus
one more pick. They are also used to predict the next sequence. The result is identical to that of
the standard algorithm.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    try_element_at,
)

from musterbook.functions.columns import array_literal
from musterbook.operators.rows import create_small_df
from musterbook.workspace import materialize

MAX_GUESS = 128


def _count_uncovered_by_position(
    option_sets: DataFrame, picked: list[str], predicted: list[str]
) -> list[Row]:
    """Count uncovered members per (position, option); a null option holds the position's total."""
    predicted_array = array_literal(predicted)
    first_match = try_element_at(array_intersect(predicted_array, "options"), lit(1))
    return (
        option_sets.filter(~arrays_overlap("options", array_literal(picked)))
        .withColumn(
            "position", coalesce(array_position(predicted_array, first_match), lit(0))
        )
        .withColumn(
            "option", explode(array_append("options", lit(None).cast("string")))
        )
        .groupBy("position", "option")
        .agg(F.sum("members").alias("members"))
        .collect()
    )


def _verify_picks(
    counts: list[Row], predicted: list[str]
) -> tuple[dict[str, int], list[str] | None]:
    """Return the verified picks with their gains, and the next prediction (None when done)."""
    options = sorted({row.option for row in counts if row.option is not None})
    option_index = {option: index for index, option in enumerate([*options, None])}
    uncovered = np.zeros((len(predicted) + 1, len(option_index)))
    for row in counts:
        uncovered[row.position, option_index[row.option]] = row.members

    verified: dict[str, int] = {}
    next_predicted: list[str] | None = None
    while (gains := uncovered[:, :-1].sum(axis=0)).any() and len(
        next_predicted or ()
    ) < MAX_GUESS:
        best_idx = gains.argmax()
        if next_predicted is None:
            verified[options[best_idx]] = int(gains[best_idx])
            if list(verified) != predicted[: len(verified)]:
                next_predicted = []
        else:
            next_predicted.append(options[best_idx])
        # Exact while the prediction holds; after that, assumes a position's options are independent.
        covered_fraction = uncovered[:, best_idx] / np.maximum(
            uncovered[:, -1], np.finfo(float).tiny
        )
        uncovered *= 1 - covered_fraction[:, None]
        uncovered[:, best_idx] = 0
    return verified, next_predicted


def greedy_set_cover(reach: DataFrame, member_col: str, option_col: str) -> DataFrame:
    """Repeatedly pick the option that covers the most uncovered members, until all are covered.

    ``reach`` maps options to the members they cover; options are non-null names from a catalog.
    Ties are broken by name in ascending order. Returns round_no, ``option_col``, newly_covered and
    total_covered.
    """
    option_sets = materialize(
        reach.groupBy(member_col)
        .agg(sort_array(collect_set(option_col)).alias("options"))
        .groupBy("options")
        .agg(count("*").alias("members"))
    )
    picks: dict[str, int] = {}
    predicted: list[str] | None = []
    while predicted is not None:
        verified, predicted = _verify_picks(
            _count_uncovered_by_position(option_sets, list(picks), predicted), predicted
        )
        picks.update(verified)
    rows = zip(
        range(1, len(picks) + 1), picks, picks.values(), accumulate(picks.values())
    )
    schema = (
        f"round_no int, {option_col} string, newly_covered bigint, total_covered bigint"
    )
    return create_small_df(reach.sparkSession, rows, schema)
