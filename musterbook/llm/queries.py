"""Queries that run each corpus operator on a full table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from musterbook.llm import (
    dedup,
    extraction,
    language,
    mixing,
    sentence_pieces,
    token_files,
    url_filter,
    vector_search,
)
from musterbook.llm.url_filter import UrlRule
from musterbook.sources.tables import read_table
from musterbook.workspace import resolve_output_folder

QUERY_ID_STEP = 50
LANGUAGE_FOLDS = 5
DOCUMENT_END_ID = 1
SOURCE_WEIGHTS = mixing.round_robin_weights(5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_main_text(
        pages, extraction.train_block_labeller(pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_main_blocks"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` other embeddings by quantized inner product for every 50th id."""
    vector = vector_search.quantize(col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return vector_search.top_inner_products(queries, vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    model = language.train_labeller(documents.filter(~col("held_out")))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "n_words", "n_switches"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = resolve_output_folder(spark, target, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, DOCUMENT_END_ID
    )
    return token_files.read_documents(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the junk rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(
        pages, url_filter.looks_like_junk(col("html")), URL_RULES
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece, hashing the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode(documents, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a mix with round-robin source weights 5, 2, 1."""
    source = col("sources")[0]
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).select(
        "doc_id",
        "size",
        source["size"].alias("source_size"),
        source["target"].alias("target"),
        "taken",
        source["name"].alias("source"),
        "copies",
    )
