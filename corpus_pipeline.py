"""Convert raw documents to token IDs: filter by language, deduplicate, resample and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from musterbook.llm import dedup, language, mixing, sentence_pieces
from musterbook.llm.queries import SOURCE_WEIGHTS
from musterbook.sources.tables import read_table
from musterbook.workspace import scratch_space, store_sized

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or where no language covers at least half the words.

    The model is trained on the ``lang`` column. Without any labels, only the first filter applies.
    """
    model = language.train_labeller(docs)
    scored_df = language.identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    min_share = MIN_LANGUAGE_SHARE if model.languages else 0
    return scored_df.filter((col("n_words") > 0) & (col("score") >= min_share)).select(
        "row.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match the target source weights."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_tokens), with ``ids`` ending in the EOS token."""
    return sentence_pieces.encode(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = store_sized(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
