"""Cluster near-duplicate documents using MinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets are first deduplicated to one representative, so exact
duplicates add no further cost. Shingles are recomputed only for representatives that share an LSH
bucket with another.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    min_by,
    struct,
    xxhash64,
)

from musterbook.llm.dedup.signatures import Similarity, list_shingles, sketch_texts
from musterbook.llm.dedup.union_find import find_components
from musterbook.llm.dedup.verification import (
    verify_candidate_pairs,
    find_cross_group_edges,
    has_multiple_groups,
)
from musterbook.llm.frames import with_batch_columns, with_group_aggregates
from musterbook.operators.joins import lookup_join
from musterbook.session import temporary_settings
from musterbook.workspace import scratch_space, store_sized

# Each step is materialized to shared storage, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, leader) for LSH buckets that contain more than one document."""
    doc_buckets = representatives.select("doc_id", explode("bands").alias("bucket"))
    bucket_members = with_group_aggregates(
        doc_buckets,
        ["bucket"],
        col("is_shared"),
        leader=F.min("doc_id"),
        is_shared=count("*") > 1,
    )
    return bucket_members.select("bucket", "doc_id", "leader")


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    candidate_texts = texts.join(
        candidates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    shingle_fn = partial(list_shingles, similarity=similarity)
    return with_batch_columns(
        candidate_texts, "text", "shingles array<long>", lambda: shingle_fn
    ).drop("text")


def _find_unresolved_members(bucket_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (doc_id, group) for the members of buckets that still span multiple groups."""
    member_groups = bucket_members.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select("bucket", "doc_id", coalesce("root", "doc_id").alias("group"))
    unresolved = with_group_aggregates(
        store_sized(member_groups),
        ["bucket"],
        col("is_mixed"),
        is_mixed=has_multiple_groups(),
    )
    return unresolved.select("doc_id", "group").distinct()


def _cluster_representatives(
    texts: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, root) for each representative that is similar to at least one other."""
    bucket_members = store_sized(_find_shared_buckets(representatives))
    candidates = store_sized(
        bucket_members.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    )
    shingle_sets = store_sized(_compute_shingle_sets(texts, candidates, similarity))
    candidate_pairs = candidates.filter(col("doc_id") != col("leader"))
    roots = find_components(
        verify_candidate_pairs(candidate_pairs, shingle_sets, similarity)
    )
    unresolved = store_sized(_find_unresolved_members(bucket_members, roots))
    if unresolved.isEmpty():
        return roots
    cross_group_edges = find_cross_group_edges(
        store_sized(unresolved.join(shingle_sets, "doc_id")), similarity
    )
    return find_components(roots.union(cross_group_edges))


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every input row of (doc_id, text).

    ``component_id`` is the minimum id in the document's connected component of the similarity
    graph, and the document with that id is marked ``kept``. Every edge is verified against the full
    sets of 64-bit shingle hashes.

    Null, empty or blank texts have no shingles and match nothing. Rows with a null id also match
    nothing; they get a null component and are kept. Duplicate rows get the same result, and an id
    with multiple texts is matched through each of them. Other columns are ignored, and empty input
    returns an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketch_fn = partial(sketch_texts, similarity=similarity)
    schema = "n_shingles long, digest binary, bands array<long>"
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch_space(spark) as persist_result, temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        sketches = store_sized(
            with_batch_columns(texts, "text", schema, lambda: sketch_fn).drop("text")
        )
        representatives = store_sized(
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        )
        roots = _cluster_representatives(texts, representatives, similarity).toDF(
            "doc_id", "root"
        )
        roots_with_min_id = with_group_aggregates(
            roots, ["root"], least=F.min("doc_id")
        )
        components = representatives.join(roots_with_min_id, "doc_id", "left").select(
            "digest", coalesce("least", "doc_id").alias("component_id")
        )
        doc_digests = sketches.drop("bands")
        clustered = lookup_join(
            doc_digests.filter(is_eligible), store_sized(components), "digest"
        )
        ineligible = doc_digests.filter(~is_eligible).withColumn(
            "component_id", col("doc_id")
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return persist_result(
            clustered.unionByName(ineligible).select(
                "doc_id", "n_shingles", "component_id", is_kept
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows that share a kept id are deduplicated to one. All rows with a null id are retained.
    """
    kept_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    keyed_rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    kept_rows = keyed_rows.join(kept_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    deduplicated = kept_rows.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))
