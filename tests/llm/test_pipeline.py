"""Tests that each corpus pipeline stage transforms a small synthetic corpus as expected."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from musterbook.llm.sentence_pieces import decode
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCUMENT_COUNT = 120


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    languages = rng.choices(["ka", "ol", "ру"], k=CLEAN_DOCUMENT_COUNT)
    texts = [generate_text(rng, 80, lang) for lang in languages]
    clean_rows = [
        (n, texts[n], languages[n], ["a", "b", None][n % 3], None)
        for n in range(CLEAN_DOCUMENT_COUNT)
    ]
    multilingual_text = " ".join(
        generate_text(rng, 30, lang) for lang in ("ka", "ol", "ру")
    )
    dirty_texts = [
        None,
        "",
        "123 !!!",
        multilingual_text,
        texts[0],
        f"{texts[1]} {texts[1][:9]}",
    ]
    return [
        *clean_rows,
        clean_rows[2],
        *((200 + n, text, None, "a", 0) for n, text in enumerate(dirty_texts)),
    ]


def test_stages_produce_expected_rows_and_preserve_schema(spark, rows, tmp_path):
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), "score", "row", "copies", "ids"
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, mixed, encoded = id_counts_by_stage
    assert filtered == Counter([*range(CLEAN_DOCUMENT_COUNT), 2, 204, 205])
    assert deduplicated == Counter(range(CLEAN_DOCUMENT_COUNT))
    assert Counter(doc_id % 3 for doc_id in mixed.elements()) == {0: 75, 1: 30, 2: 15}
    assert encoded == mixed
    assert all(row.decoded == rows[row.doc_id][1] for row in decode(docs_df).collect())


def test_unlabelled_documents_pass_language_filter(spark):
    texts = ["many words " * 30_000, "123", None]
    docs_df = create_small_df(
        spark, [(None, text, None, None, None) for text in texts], DOCUMENTS_SCHEMA
    )
    filtered_rows = corpus_pipeline.keep_identified(spark, docs_df, "").collect()
    assert [row.text for row in filtered_rows] == texts[:1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == ["doc_id", "ids", "n_tokens"]
