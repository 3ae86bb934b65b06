"""Test forward-backward against brute force, and language ID on held-out and code-switched text."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from musterbook.llm import queries
from musterbook.llm.language import identify_languages, label_words, train_labeller
from musterbook.llm.language.crf import Lattice
from musterbook.operators.rows import create_small_df
from musterbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    read_column,
    create_texts_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["ka"] * 200 + ["ol"] * 40 + ["ру"] * 10
    rows = [(n, generate_text(rng, 60, lang), lang) for n, lang in enumerate(languages)]
    edge_cases = [
        (None, "kata", "ka"),
        (900, None, "ol"),
        (901, "kata", None),
        (902, "", "ol"),
        rows[0],
    ]
    return train_labeller(
        add_conflicting_columns(
            create_small_df(spark, rows + edge_cases, LABELLED_SCHEMA), "documents"
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(emissions)
    expected_transitions = np.zeros_like(transitions)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        positions, paths = np.arange(start, stop), [
            *product(range(3), repeat=stop - start)
        ]
        paths = np.array(paths, int).reshape(len(paths), -1)
        weights = [
            emissions[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[positions, path] += weight / sum(weights)
            np.add.at(
                expected_transitions, (path[:-1], path[1:]), weight / sum(weights)
            )
    lattice = Lattice(emissions, transitions, lengths)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_moves() == pytest.approx(expected_transitions)


def test_labels_each_word_in_code_switched_text(spark, model):
    rng = random.Random(1)
    segments = [(rng.randint(3, 15), rng.choice(list(SYLLABLES))) for _ in range(200)]
    texts_df = create_texts_df(
        spark, [" ".join(generate_text(rng, *segment) for segment in segments)]
    )
    expected = [lang for num_words, lang in segments for _ in range(num_words)]
    predicted = [word.lang for word in label_words(texts_df, model).first().words]
    assert np.mean(np.array(predicted) == expected) > 0.99
    summary = identify_languages(texts_df, model).first()
    assert summary.score == pytest.approx(
        expected.count(summary.lang_pred) / len(expected), abs=0.01
    )
    assert summary.n_switches == pytest.approx(
        sum(a != b for a, b in pairwise(expected)), abs=4
    )


def test_unknown_word_language_is_inferred_from_context(spark, model):
    texts_df = create_texts_df(
        spark, ["kata kumi QQQ, shiro naki", "olber achei QQQ, pfün undsch"]
    )
    middle_words = [
        row.words[2] for row in label_words(texts_df, model).orderBy("doc_id").collect()
    ]
    assert [word[:2] for word in middle_words] == [("qqq", "ka"), ("qqq", "ol")]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    texts_df = create_texts_df(
        spark, [f"{generate_text(rng, 10_000)} {generate_text(rng, 30_000, 'ol')}"]
    )
    assert identify_languages(texts_df, model).first()[2:5] == (
        "ol",
        pytest.approx(0.75, 0.01),
        40_000,
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    texts_df = add_conflicting_columns(
        create_texts_df(spark, EDGE_CASE_TEXTS * 2), "score", "lang_pred", "lang"
    )
    predictions_df = identify_languages(texts_df, model)
    rows = rows_of(predictions_df.select("doc_id", "text", "lang_pred", "score"))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for _, text, lang, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert label_words(create_texts_df(spark, [None]), model).first().words == []
    assert (
        physical_plan(predictions_df.filter("score > 0.5")).count(") ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "rows, lang", [([], "und"), ([(1, "a", None)], "und"), ([(1, None, "x")], "x")]
)
def test_training_on_empty_or_null_data_returns_usable_model(spark, rows, lang):
    trained_model = train_labeller(create_small_df(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(create_texts_df(spark, ["kata"]), trained_model)
        .first()
        .lang_pred
        == lang
    )
    assert identify_languages(create_texts_df(spark, []), trained_model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    predictions = rows_of(queries.document_languages(spark, medium_data))
    true_labels = dict(
        zip(
            *(
                read_column(medium_data, "documents", name)
                for name in ("doc_id", "lang")
            )
        )
    )
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [row[0] for row in predictions if row[1]] == sorted(held_out_ids)
    assert (
        np.mean([row[2] == true_labels[row[0]] for row in predictions if row[1]]) > 0.97
    )

    corrupted_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    documents_df = read_table(spark, medium_data, "documents").withColumn(
        "lang", corrupted_lang
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_predictions = rows_of(queries.document_languages(spark, str(tmp_path)))
    assert [row[:3] for row in rerun_predictions] == [row[:3] for row in predictions]
