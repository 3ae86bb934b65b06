"""Rank the poll's male and female entries separately, then pair them by rank."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from musterbook.datasets import POLL_ENTRY_KEY, GENDER, POLL, VOTES
from musterbook.functions.columns import all_of, all_not_null
from musterbook.loader import draft_database
from musterbook.operators.ordering import with_row_number, with_count_below
from musterbook.operators.pairing import (
    EDITION,
    STRETCH,
    join_cohorts_by_rank,
    explode_editions,
)
from musterbook.operators.rows import unpivot
from musterbook.plans.inputs import FEMALE, MALE, read_cohort_entries, single_gender
from musterbook.sources.csv_tables import scan_csv, write_csv
from musterbook.sources.database import Draft
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize, resolve_output_folder

PAIRS_CSV = "pairs_csv"
# Maps column names to the header labels of the exported CSV.
PAIR_LABELS = {
    "male_rank": "Ranking",
    "male_char": "Male Character",
    "male_game": "Male Character Game",
    "female_char": "Female Character",
    "female_game": "Female Character Game",
}

# 200 steps bound the percentile rank error at 0.0025; the quantile sketch adds at most 0.0005.
PERCENTILE_STEPS = 200
PERCENTILE_ACCURACY = 2000

_RANK_ORDER = ("ranking", "char_id", "game")
_EDITIONS = ("old", "new")


def _read_ranked_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort_entries(spark, data_dir).filter(col("ranking").isNotNull())


def _pair_cohorts(
    entries: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    editions: Sequence[str] = (),
) -> DataFrame:
    """Pair male and female entries by cohort rank within each ``partition_by`` group.

    Return ``partition_by``, ``cohort_rank``, and ``male`` and ``female`` structs of ``columns``.

    ``editions`` names boolean columns that flag which poll editions include a row. Each edition is
    paired separately, and its pairs also have ``edition`` and ``stretch`` (rank bucket) columns.
    """
    required_cols = dict.fromkeys(
        [*partition_by, *editions, "cohort", *_RANK_ORDER, *columns]
    )
    df = materialize(entries.select(*required_cols))
    group_keys = [*partition_by, "cohort"]
    join_keys = [*partition_by, "cohort_rank"]
    ranked = with_row_number(
        df, group_keys, _RANK_ORDER, "cohort_rank", like=df, subsets=editions
    )
    males = df.filter(col("cohort") == MALE)
    if editions:
        max_rank = max(males.agg(*map(count_if, editions)).first())
        ranked = explode_editions(ranked, editions, "cohort_rank", max_rank)
        join_keys = [STRETCH, EDITION, *join_keys]
    male_count = None if partition_by or editions else males.count()
    return join_cohorts_by_rank(
        ranked, join_keys, "cohort", MALE, FEMALE, columns, male_count
    )


def _build_overall_pairs(entries: DataFrame) -> DataFrame:
    rank = col("cohort_rank")
    return _pair_cohorts(entries, POLL_ENTRY_KEY).select(
        rank.alias("male_rank"),
        col("male.char_id").alias("male_char"),
        col("male.game").alias("male_game"),
        when(col(FEMALE).isNotNull(), rank).alias("female_rank"),
        col("female.char_id").alias("female_char"),
        col("female.game").alias("female_game"),
    )


def cohort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's 1-based rank within its cohort, with its overall ranking and votes."""
    entries = _read_ranked_entries(spark, data_dir)
    return with_row_number(entries, ["cohort"], _RANK_ORDER, "cohort_rank").select(
        *POLL_ENTRY_KEY,
        "cohort",
        "cohort_rank",
        col("ranking").alias("overall_ranking"),
        "votes",
    )


def poll_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the k-th ranked male entry with the k-th ranked female entry, sorted by rank.

    Ranks come from the published ranking, not the vote counts. Surplus male entries stay unpaired,
    surplus female entries are dropped, and entries with both gender flags or neither are excluded.
    """
    return _build_overall_pairs(_read_ranked_entries(spark, data_dir))


def pairing_within_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entries by cohort rank within each game and sum the votes of each pair."""
    pairs = _pair_cohorts(
        _read_ranked_entries(spark, data_dir), ["char_id", "votes"], ["game"]
    )
    return pairs.select(
        "game",
        col("cohort_rank").alias("pair_no"),
        col("male.char_id").alias("male_char"),
        col("female.char_id").alias("female_char"),
        (col("male.votes").cast("long") + col("female.votes")).alias("pair_votes"),
    )


def _get_first_and_last_values(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first (old_*) and last (new_*) reported values of ``columns`` for each entry."""
    grouped = reports.filter(all_not_null(POLL_ENTRY_KEY)).groupBy(*POLL_ENTRY_KEY)
    return grouped.agg(
        *(min_by(name, "row_id").alias(f"old_{name}") for name in columns),
        *(max_by(name, "row_id").alias(f"new_{name}") for name in columns),
    )


def _find_changed_partners(pairs: DataFrame) -> DataFrame:
    """Return the male entries whose pairing differs between editions, with old and new values."""
    pair_cols = {
        "rank": col("cohort_rank"),
        "partner_char": col("female.char_id"),
        "partner_game": col("female.game"),
    }
    edition_cols = {
        f"{edition}_{name}": when(col(EDITION) == edition, value)
        for edition in _EDITIONS
        for name, value in pair_cols.items()
    }
    same_partner = all_of(
        col(f"old_{name}").eqNullSafe(col(f"new_{name}"))
        for name in ("partner_char", "partner_game")
    )
    change_kind = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "removed")
        .when(~same_partner, "new_partner")
    )

    def diff_editions(df: DataFrame, *keys: str) -> DataFrame:
        merged = df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in edition_cols)
        )
        return merged.filter(change_kind.isNotNull())

    # Pairs in the same rank bucket (STRETCH) are co-located, so the first pass needs no shuffle.
    # Only rows that differ, or whose counterpart may be in another bucket, are shuffled.
    edition_rows = pairs.withColumns(edition_cols).select(
        "male.*", STRETCH, *edition_cols
    )
    changed = diff_editions(
        diff_editions(edition_rows, *POLL_ENTRY_KEY, STRETCH), *POLL_ENTRY_KEY
    )
    return changed.select(
        *POLL_ENTRY_KEY, change_kind.alias("change_kind"), *edition_cols
    )


def pairing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male entries that are added, removed or get a new partner after corrections.

    The old pairing uses each entry's first reports and the new pairing uses its latest.
    """
    votes, gender = read_tables(spark, data_dir, "poll_votes", "poll_gender")
    # Reduce each gender report to one flag (null if in neither cohort) to keep the shuffle small.
    cohorts = gender.withColumn("male_cohort", single_gender() == MALE)
    joined = _get_first_and_last_values(votes, ["ranking"]).join(
        _get_first_and_last_values(cohorts, ["male_cohort"]), list(POLL_ENTRY_KEY)
    )

    def build_edition_columns(edition: str) -> dict[str, Column]:
        is_male = col(f"{edition}_male_cohort")
        cohort = when(is_male, MALE).when(~is_male, FEMALE)
        return {"ranking": col(f"{edition}_ranking"), "cohort": cohort}

    # An unchanged entry produces a single row that belongs to both editions.
    old, new = map(build_edition_columns, _EDITIONS)
    is_unchanged = all_of(old[name].eqNullSafe(new[name]) for name in old)
    versions = {
        "first": {**old, "old": lit(True), "new": is_unchanged},
        "last": {**new, "old": lit(False), "new": ~is_unchanged},
    }
    is_eligible = all_not_null(["ranking", "cohort"]) & (col("old") | col("new"))
    entries = unpivot(joined, POLL_ENTRY_KEY, "version", versions).filter(is_eligible)
    return _find_changed_partners(
        _pair_cohorts(entries, POLL_ENTRY_KEY, editions=_EDITIONS)
    )


def approx_cohort_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each entry's cohort that ranks ahead of it, without a global sort."""
    entries = materialize(
        _read_ranked_entries(spark, data_dir).select(
            *POLL_ENTRY_KEY, "cohort", "ranking"
        )
    )
    midpoints = [(step + 0.5) / PERCENTILE_STEPS for step in range(PERCENTILE_STEPS)]
    quantiles = percentile_approx("ranking", midpoints, PERCENTILE_ACCURACY)
    cohort_quantiles = dict(entries.groupBy("cohort").agg(quantiles).collect())
    # Both cohorts share one sorted boundary list, so male entries are offset by all female bounds.
    bounds = [
        {"cohort": cohort, "ranking": q}
        for cohort in sorted(cohort_quantiles)
        for q in cohort_quantiles[cohort]
    ]
    key = struct("cohort", "ranking")
    bucketed = with_count_below(
        entries, "passed", key, [json.dumps(bound) for bound in bounds]
    )
    offset = when(
        col("cohort") == MALE, len(cohort_quantiles.get(FEMALE, ()))
    ).otherwise(0)
    share_ahead = (col("passed") - offset) / PERCENTILE_STEPS
    return bucketed.select(*entries.columns, share_ahead.alias("share_ahead"))


def poll_pairing_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the pairing to CSV in rank order and return the records read back from the export.

    Overwrites ``<target>/exports/pairs_csv``. A missing partner is written as the string NULL.
    """
    draft = Draft(spark, resolve_output_folder(spark, target, "pairs"), amend=True)
    pairs = poll_pairing(spark, data_dir).select(*PAIR_LABELS)
    write_csv(pairs, draft.reserve_export(PAIRS_CSV), PAIR_LABELS)
    (folder,) = draft.publish().folders(PAIRS_CSV)
    header = list(PAIR_LABELS.values())
    records = scan_csv(spark, folder, header, keep_empty_text=True).toDF(*PAIR_LABELS)
    return records.select(
        col("male_rank").cast("long").alias("ranking"), *records.columns[1:]
    )


def poll_files_to_pairing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the poll pipeline end to end: load and validate the source CSVs, then export the pairs.

    Publishes ``votes``, ``gender``, ``quarantine`` and ``exports/pairs_csv`` to ``target`` in a
    single release.
    """
    draft = draft_database(
        spark, POLL, source, resolve_output_folder(spark, target, "poll-pairs")
    )
    cohorts = (
        draft.read(GENDER.name)
        .select(*POLL_ENTRY_KEY, single_gender().alias("cohort"))
        .dropna()
    )
    entries = draft.read(VOTES.name).join(cohorts, list(POLL_ENTRY_KEY))
    pairs = materialize(_build_overall_pairs(entries).select(*PAIR_LABELS))
    write_csv(pairs, draft.reserve_export(PAIRS_CSV), PAIR_LABELS)
    draft.publish()
    return pairs
