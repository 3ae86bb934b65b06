"""Fuzzy-match names within edit distance 1, without pairwise comparison.

Two names match if, after ASCII lowercasing, they are equal or differ by inserting, deleting or
replacing one code point. Each name is indexed by its *deletion variants* (the ``stem`` column): the
name itself, and the name with one code point deleted. Two different names match if and only if one
is a variant of the other, or deleting the same position from both gives the same variant. The
number of distinct names sharing a variant is bounded by its length and the alphabet size,
regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    translate,
    when,
    xxhash64,
)

from musterbook.operators.components import connected_components
from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize, repartition_for_compute, store_sized

_NO_DELETION = 0
_DIGEST_LENGTH = 64


def _lowercase_ascii(name_col: str) -> Column:
    return translate(name_col, ascii_uppercase, ascii_lowercase).alias("folded")


def _with_deletion_positions(df: DataFrame) -> DataFrame:
    """Explode each name to one row per ``gap``: the position to delete, or 0 for no deletion."""
    return df.withColumn(
        "gap", explode(sequence(lit(_NO_DELETION), F.length("folded")))
    )


def _hash_if_long(text: Column) -> Column:
    """Return the text if it is shorter than a SHA-256 digest, otherwise its digest.

    Without hashing, the total size of a name's variants is quadratic in its length.
    """
    return when(F.length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _deletion_variant() -> Column:
    position = col("gap")
    return concat(left("folded", position - 1), substr("folded", position + 1))


def _with_deletion_variants(df: DataFrame) -> DataFrame:
    return df.withColumn("stem", _deletion_variant()).withColumn(
        "stem", _hash_if_long(col("stem"))
    )


def _is_run_start() -> Column:
    """Return true if ``gap`` is 0 or the first position in a run of identical characters.

    Deleting any character of a run such as 'll' gives the same variant, so only the first counts.
    """
    position, length = col("gap"), lit(1)
    return (position <= 1) | (
        substr("folded", position, length) != substr("folded", position - 1, length)
    )


def _links(df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return (folded, partner) edges that connect all matching names.

    Builds a star graph per variant rather than generating all pairs.
    """
    hashed_names = df.withColumn("tag", xxhash64(*scope_cols, "folded"))
    # Shuffle names and variants as hashes. The few variants that share a hash are then rebuilt
    # and compared exactly, so a hash collision can neither add nor drop an edge.
    hashed_variants = _with_deletion_positions(
        repartition_for_compute(hashed_names, "tag")
    ).select(
        xxhash64(*scope_cols, _deletion_variant()).alias("shelf"),
        "tag",
        "gap",
        _is_run_start().alias("counts"),
    )
    shared_variants = _with_deletion_variants(
        repartition_for_compute(hashed_variants, "shelf")
        .withColumn("sharers", count_if("counts").over(Window.partitionBy("shelf")))
        .filter(col("sharers") > 1)
        .join(hashed_names.hint("merge"), "tag")
    )
    unmodified_name = F.min(when(col("gap") == _NO_DELETION, col("folded")))
    representative = coalesce(
        unmodified_name.over(Window.partitionBy(*scope_cols, "stem")),
        F.min("folded").over(Window.partitionBy(*scope_cols, "stem", "gap")),
    )
    return shared_variants.select(
        *scope_cols, "folded", representative.alias("partner")
    )


def group_spelling_variants(
    df: DataFrame, name_col: str, scope_cols: Sequence[str]
) -> DataFrame:
    """Cluster transitively matching spellings that have the same ``scope_cols`` values.

    Returns ``scope_cols``, ``name_col``, group_name (the first spelling in sort order) and
    group_size for every distinct non-null spelling in a group of two or more.
    """

    def build_node_id(folded_col: str) -> Column:
        return to_json(
            array(*(col(column).cast("string") for column in scope_cols), folded_col)
        )

    spellings = materialize(
        df.select(*scope_cols, name_col)
        .dropna()
        .distinct()
        .select("*", _lowercase_ascii(name_col))
    )
    name_pairs = _links(spellings.select(*scope_cols, "folded").distinct(), scope_cols)
    edges = name_pairs.select(
        build_node_id("folded").alias("one"), build_node_id("partner").alias("other")
    )
    components = connected_components(edges, "one", "other")
    members = lookup_join(
        spellings.select(*scope_cols, name_col, build_node_id("folded").alias("node")),
        components,
        "node",
        "left",
    ).select(*scope_cols, name_col, coalesce("component", "node").alias("component"))
    groups = (
        members.groupBy("component")
        .agg(F.min(name_col).alias("group_name"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return lookup_join(members, groups, "component").drop("component")


def suggest_names(
    query_df: DataFrame, reference_df: DataFrame, name_col: str
) -> DataFrame:
    """Add candidates, suggestion and edits to ``query_df`` by matching against ``reference_df``.

    ``candidates`` counts the distinct reference names that match the row's ``name_col``. The
    suggestion is the match with the fewest edits, with ties broken by code point order.
    """
    grouped_spellings = (
        reference_df.select(name_col)
        .dropna()
        .distinct()
        .groupBy(_lowercase_ascii(name_col))
    )
    normalized_names = grouped_spellings.agg(
        count("*").alias("names"), F.min(name_col).alias("first_name")
    )
    query_key = _hash_if_long(col("folded")).alias("question")
    probes = store_sized(
        _with_deletion_variants(
            _with_deletion_positions(
                query_df.select(_lowercase_ascii(name_col)).distinct()
            )
        ).select(
            query_key,
            F.length("folded").alias("length"),
            "stem",
            col("gap").alias("probe_gap"),
            _is_run_start().alias("probe_counts"),
        )
    )
    variant_index = (
        _with_deletion_variants(
            _with_deletion_positions(
                repartition_for_compute(normalized_names, "folded")
            )
        )
        .join(probes.select("stem"), "stem", "left_semi")
        .groupBy("stem", "gap")
        .agg(
            F.sum("names").alias("names"),
            F.sum(when(_is_run_start(), col("names"))).alias("names_counted_here"),
            F.min("first_name").alias("first_name"),
        )
    )

    # Each matching name is counted under exactly one variant and position. The exception is an
    # exact match, which also appears at every deletion position; that overcount is subtracted below.
    position = col("gap")
    probe_position = col("probe_gap")
    match_count = (
        when(position == probe_position, col("names"))
        .when(probe_position == _NO_DELETION, col("names_counted_here"))
        .when((position == _NO_DELETION) & col("probe_counts"), col("names"))
    )
    is_exact_match = (position == _NO_DELETION) & (probe_position == _NO_DELETION)
    exact_match_count = F.sum(when(is_exact_match, col("names")).otherwise(0))
    best_match = F.min(
        struct((~is_exact_match).cast("int").alias("edits"), "first_name")
    )
    matches = (
        variant_index.join(probes, "stem")
        .filter(match_count.isNotNull())
        .groupBy("question", "length")
        .agg(
            (F.sum(match_count) - exact_match_count * col("length")).alias(
                "candidates"
            ),
            best_match["first_name"].alias("suggestion"),
            best_match["edits"].alias("edits"),
        )
    )
    keyed_df = query_df.select("*", _lowercase_ascii(name_col)).select(
        *query_df.columns, query_key
    )
    joined_df = lookup_join(keyed_df, matches, "question", "left")
    return joined_df.drop("question", "length").fillna({"candidates": 0})
