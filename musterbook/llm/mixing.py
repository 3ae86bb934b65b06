"""Mix overlapping sources to target weights.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates
each pattern's words to the source quotas. The marginal cost increases with a pattern's usage, so
text is repeated only when no less-used text can fill a quota. Each pattern's documents are then
sampled in a seeded order until its allocation is exhausted, and the last few are selected by size
so that whole documents add up to the allocation.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from musterbook.llm.frames import split_words
from musterbook.operators.ordering import RangePartitionedWindow, running_sum
from musterbook.operators.rows import create_small_df
from musterbook.workspace import store_sized

MAX_PATTERNS = 100_000
COST_STEPS_PER_PASS = 8

Source = str | None
SourceSet = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def round_robin_weights(
    *weights: float,
) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Assign ``weights`` round-robin to the sources, which arrive sorted by code point, null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, redistributing any excess over ``max_repeats`` x source size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        uncapped_target = remaining_words * shares[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_repeats * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= shares[source]
    return targets


class _FlowNetwork:
    """Bipartite flow network from patterns to their sources, with flow measured in words."""

    def __init__(self, patterns: Sequence[SourceSet]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self.spare = dict.fromkeys(patterns, 0)
        self._suppliers: dict[Source, list[SourceSet]] = defaultdict(list)
        for pattern in patterns:
            for source in pattern:
                self._suppliers[source].append(pattern)

    def supply(self, source: Source, demand: int) -> int:
        """Route up to ``demand`` words of spare capacity to a source and return the unmet demand."""
        for pattern in self._suppliers[source]:
            demand -= self._push([(pattern, source)], demand)
        while demand and (path := self._detour(source)):
            demand -= self._push(path, demand)
        return demand

    def _detour(self, sink: Source) -> list[tuple[SourceSet, Source]]:
        """Find the shortest augmenting path to ``sink`` by BFS, rerouting other sources' flow."""
        queue, visited = deque([(sink, [])]), {sink}
        while queue:
            source, path_to_sink = queue.popleft()
            for pattern in self._suppliers[source]:
                path = [(pattern, source), *path_to_sink]
                if self.spare[pattern]:
                    return path
                for neighbor, edge_flow in self.flow[pattern].items():
                    if edge_flow and neighbor not in visited:
                        visited.add(neighbor)
                        queue.append((neighbor, path))
        return []

    def _push(self, path: Sequence[tuple[SourceSet, Source]], demand: int) -> int:
        back_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        bottleneck = min(
            demand, self.spare[path[0][0]], *(self.flow[p][s] for p, s in back_edges)
        )
        self.spare[path[0][0]] -= bottleneck
        for pattern, source in path:
            self.flow[pattern][source] += bottleneck
        for pattern, source in back_edges:
            self.flow[pattern][source] -= bottleneck
        return bottleneck


def min_cost_max_flow(
    capacities: Mapping[SourceSet, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    steps_per_pass: int = COST_STEPS_PER_PASS,
) -> dict[SourceSet, dict[Source, int]]:
    """Return the words each pattern allocates to each of its sources, as a min-cost max flow.

    Each pass over a pattern is split into ``steps_per_pass`` equal steps, and a word in step s
    costs s. No other edge has a cost, so an augmenting path costs the same as its step. Successive
    shortest paths therefore reduces to adding each step's capacity in order and exhausting the
    augmenting paths after each one.
    """
    network, unmet = _FlowNetwork(list(capacities)), dict(quotas)
    for step in range(max_repeats * steps_per_pass):
        for pattern, size in capacities.items():
            step_capacity = (
                size * (step + 1) // steps_per_pass - size * step // steps_per_pass
            )
            network.spare[pattern] += step_capacity
        unmet = {
            name: network.supply(name, demand)
            for name, demand in unmet.items()
            if demand
        }
    return network.flow


def approximate_subset_sum(sizes: np.ndarray, target: int) -> np.ndarray:
    """Return a mask selecting ``sizes`` that sum to approximately ``target``.

    A greedy pass selects items in order, skipping those that no longer fit. Local search then adds,
    removes or swaps one item at a time for as long as that reduces the error.
    """
    # Two zero-size sentinels, one selected and one not, let adds and removals be treated as swaps.
    sizes, mask = np.append(sizes, [0, 0]), np.zeros(len(sizes) + 2, bool)
    for index, size in enumerate(sizes.tolist()):
        if size <= target:
            mask[index], target = True, target - size
    while target:
        mask[-2:] = True, False
        selected = np.flatnonzero(mask)
        unselected = np.flatnonzero(~mask)
        unselected = unselected[np.argsort(sizes[unselected], kind="stable")]
        upper = np.searchsorted(sizes[unselected], sizes[selected] + target)
        swap_in = unselected.take(np.concatenate([upper - 1, upper]), mode="clip")
        swap_out = np.tile(selected, 2)
        residuals = target + sizes[swap_out] - sizes[swap_in]
        best = np.abs(residuals).argmin()
        if abs(residuals[best]) >= abs(target):
            break
        mask[swap_out[best]], mask[swap_in[best]], target = False, True, residuals[best]
    return mask[:-2]


def _with_last_pass(cumulative_df: DataFrame) -> DataFrame:
    """Add ``in_last_pass``: whether a document is selected in its pattern's final, partial pass.

    That pass has a budget of ``last_pass`` words. Only documents whose ``end`` is within
    ``2 * longest`` of that cutoff are grouped into one task, regardless of the pattern's size.
    """

    def select_boundary_rows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("end")
        sizes = rows["size"].to_numpy()
        start_offset = rows["end"][0].as_py() - sizes[0]
        mask = approximate_subset_sum(
            sizes, rows["last_pass"][0].as_py() - start_offset
        )
        return rows.append_column("in_last_pass", [mask])

    excess = col("end") - col("last_pass")
    is_boundary = (col("size") > 0) & (F.abs(excess) <= 2 * col("longest"))
    non_boundary_df = cumulative_df.filter(~is_boundary).withColumn(
        "in_last_pass", excess <= 0
    )
    boundary_df = (
        cumulative_df.filter(is_boundary)
        .groupBy("pattern")
        .applyInArrow(select_boundary_rows, non_boundary_df.schema)
    )
    return non_boundary_df.union(boundary_df)


def _source_set_key(documents: DataFrame, sources: str) -> Column:
    is_array = isinstance(documents.select(sources).schema[0].dataType, ArrayType)
    names = (col(sources) if is_array else array(sources)).cast("array<string>")
    members = when(F.size(names) > 0, names).otherwise(array(lit(None).cast("string")))
    return to_json(array_sort(array_distinct(members)))


def _build_mix_plan(
    sized_df: DataFrame, weights: Weights, total: int | None, max_repeats: int
) -> DataFrame:
    """Return one row per pattern: total size, max document size, cumulative flow and sources."""
    stats_df = sized_df.groupBy("pattern").agg(F.sum("size"), F.max("size"))
    pattern_stats = sorted(stats_df.limit(MAX_PATTERNS + 1).collect())
    if len(pattern_stats) > MAX_PATTERNS:
        raise ValueError(
            f"over {MAX_PATTERNS} combinations of sources; use coarser sources"
        )
    patterns = {key: tuple(json.loads(key)) for key, _, _ in pattern_stats}
    capacities = {patterns[key]: size for key, size, _ in pattern_stats}
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, size in capacities.items():
        for source in pattern:
            sizes[source] += size
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    total = sum(capacities.values()) if total is None else total
    targets = compute_capped_targets(sizes, weights, total, max_repeats)
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_max_flow(capacities, quotas, max_repeats)
    rows = [
        (
            key,
            size,
            max_doc_size,
            [*accumulate(flow[patterns[key]].values())],
            [
                (source, sizes[source], float(targets[source]))
                for source in patterns[key]
            ],
        )
        for key, size, max_doc_size in pattern_stats
    ]
    schema = (
        "pattern string, pattern_size long, longest long, flow_ends array<long>, "
        "sources array<struct<name: string, size: long, target: double>>"
    )
    return create_small_df(sized_df.sparkSession, rows, schema)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total: int | None = None,
    max_repeats: int = 3,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's number of copies in a mix of ``total`` words (default: the corpus size).

    ``sources`` names a column holding one source or an array of sources, and ``size`` is the row
    size expression (default: the word count of ``text``). The result has one row per input row:
    ``doc_id``, ``size``, ``sources`` (each with name, size and target), ``copies``, ``taken``
    (copies times size) and ``credited`` (the source each copy is attributed to).

    Documents are never split. A source with no shared documents usually meets its target exactly,
    and is off by at most half a document. Overlapping sources with too few documents to fill all
    their quotas remain under target. The result is deterministic for a given seed, regardless of
    partitioning.

    A null or missing source maps to the source ``None``; sources without a weight get no quota.
    Null text has size 0, and rows of size 0 are never sampled. Duplicate rows and null ids count as
    separate documents, other columns are ignored, and empty input gives an empty result. More than
    ``MAX_PATTERNS`` patterns raise an error.
    """
    if max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    size = F.size(split_words(col("text"))) if size is None else greatest(size, lit(0))
    sized_df = store_sized(
        documents.select(
            "doc_id",
            size.cast("long").alias("size"),
            _source_set_key(documents, sources).alias("pattern"),
        )
    )
    plan_df = broadcast(_build_mix_plan(sized_df, weights, total, max_repeats))
    flow = array_max("flow_ends")
    pattern_size = greatest("pattern_size", lit(1))
    last_pass = (flow % pattern_size).alias("last_pass")
    planned_df = sized_df.join(plan_df, "pattern").select(
        *sized_df.columns, "longest", last_pass
    )
    # Sort documents that exceed the final pass's budget on their own after all others.
    is_too_long = col("size") > col("last_pass")
    sort_keys = [is_too_long, xxhash64(lit(seed), "doc_id"), "doc_id", "size"]
    cumulative_df = RangePartitionedWindow(planned_df, ["pattern"], sort_keys).compute(
        planned_df, end=running_sum("size")
    )
    num_passes = call_function("div", flow, pattern_size) + col("in_last_pass").cast(
        "int"
    )

    # A pattern's documents are concatenated across passes, and its sources own consecutive offset
    # ranges. Each copy is attributed to the range containing its midpoint, or else the last range.
    def credited_source(pass_index: Column) -> Column:
        midpoint = pass_index * pattern_size + col("end") - col("size") / 2
        preceding_ends = F.filter(
            "flow_ends", lambda end: (end <= midpoint) & (end < flow)
        )
        return col("sources")[F.size(preceding_ends)]["name"]

    pass_indices = F.filter(
        sequence(lit(0), lit(max_repeats - 1)),
        lambda pass_index: (pass_index < num_passes) & (col("size") > 0),
    )
    return (
        _with_last_pass(cumulative_df)
        .join(plan_df, "pattern")
        .select(
            "doc_id",
            "size",
            "sources",
            transform(pass_indices, credited_source).alias("credited"),
        )
        .withColumns(
            {"copies": F.size("credited"), "taken": F.size("credited") * col("size")}
        )
    )


def apply_mix(documents: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by the number of copies of its ``doc_id`` in ``mix_df``.

    Rows with the same id are deduplicated, and the remaining row gets the sum of their copies.
    """
    # A struct key makes the join null-safe and lets the aggregation and join share one shuffle.
    join_key = struct("doc_id").alias("key")
    copies_df = (
        mix_df.select(join_key, "copies")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    rows_df = documents.select(join_key, struct("*").alias("row"))
    rows_df = rows_df.groupBy("key").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    sampled_df = rows_df.join(copies_df.filter(col("copies") > 0).hint("merge"), "key")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
