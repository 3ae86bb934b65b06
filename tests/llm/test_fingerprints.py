"""Test fingerprint similarity estimates against the exact Jaccard similarity."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from musterbook.llm.fingerprints import Fingerprinter, with_fingerprint
from musterbook.operators.rows import create_small_df
from musterbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    jaccard,
    create_texts_df,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of


def compute_similarities(
    spark, pairs: list[tuple], fingerprinter: Fingerprinter = Fingerprinter()
) -> np.ndarray:
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_small_df(spark, rows, "n int, a string, b string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(col("a")), fingerprinter.fingerprint(col("b"))
    )
    return np.array([value for _, value in rows_of(pairs_df.select("n", similarity))])


@pytest.mark.parametrize("words, bits", [(8, 4), (40, 1), (40, 16), (600, 2)])
def test_similarity_is_unbiased_regardless_of_empty_bins(spark, words, bits):
    rng = random.Random(words)
    prefixes = [generate_text(rng, words) for _ in range(150)]
    pairs = [
        tuple(f"{prefix} {generate_text(rng, words // 3)}" for _ in "ab")
        for prefix in prefixes
    ]
    expected = [jaccard(*map(shingles_of, pair)) for pair in pairs]
    errors = compute_similarities(spark, pairs, Fingerprinter(bits=bits)) - expected
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    similarities = compute_similarities(
        spark, [(f"word {n}", f"other {n}") for n in range(200)]
    )
    assert similarities.min() == 0 and similarities.max() < 0.08


def test_edge_case_fingerprints_depend_only_on_words(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two\nSPACES three "]
    result_df = with_fingerprint(
        add_conflicting_columns(create_texts_df(spark, texts), "fingerprint")
    )
    fingerprints = [
        value for _, value in rows_of(result_df.select("doc_id", "fingerprint"))
    ]
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints)
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) : -1]
    )
    assert len(set(fingerprints[:4])) == 1 and fingerprints[0] != fingerprints[4]
    assert fingerprints[-1] == fingerprints[texts.index("two  spaces   three")]
    assert (
        compute_similarities(spark, [(text, text) for text in EDGE_CASE_TEXTS]) == 1
    ).all()
    assert with_fingerprint(create_texts_df(spark, [])).isEmpty()


def test_long_text_is_not_truncated(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 20_000)
    (similarity,) = compute_similarities(
        spark, [tuple(f"{prefix} {generate_text(rng, 20_000)}" for _ in "ab")]
    )
    assert similarity == pytest.approx(1 / 3, abs=0.1)


def test_null_fingerprint_has_null_similarity(spark):
    similarity = Fingerprinter().likeness(lit(None).cast("string"), lit("0" * 256))
    assert spark.range(1).select(similarity).first()[0] is None


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, small_data):
    plan = physical_plan(with_fingerprint(read_table(spark, small_data, "documents")))
    assert not re.search("Python|Arrow|Exchange", plan)
