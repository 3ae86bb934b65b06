"""Train the word labeller on a corpus, and apply it to whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, length, lit, pmod, substring

from musterbook.llm import arrays
from musterbook.llm.frames import (
    BATCH_BYTES,
    bounded_sample,
    sampling_key,
    with_batch_columns,
)
from musterbook.llm.language.crf import WordLabeller, tokenize_letter_words
from musterbook.llm.sequences import scatter_add_columns
from musterbook.operators.rows import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Task memory scales with words times languages, so the batch size shrinks as languages are added.
_BATCH_BYTES_TIMES_LANGUAGES = 24 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch, 4 * BATCH_BYTES):
            for language in pc.unique(chunk["lang"]):
                words = tokenize_letter_words(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                languages = pa.repeat(language, len(counts))
                counts_batch = pa.record_batch(
                    {"lang": languages, "word": words.vocabulary, "uses": counts}
                )
                yield counts_batch.filter(counts > 0)


def _build_lexicon(labelled_df: DataFrame, lexicon_words: int) -> pa.Table:
    """Return (lang, word, rate) for words with count >= 2 and rate >= 1 / ``lexicon_words``."""
    counts_df = (
        labelled_df.select("lang", "text")
        .mapInArrow(_count_words, "lang string, word string, uses long")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    totals_df = broadcast(counts_df.groupBy("lang").agg(F.sum("uses").alias("total")))
    # Use a single comparison against the total, so both sides of the join reuse the same shuffle.
    is_common = col("uses") >= greatest(col("total") / lexicon_words, lit(2))
    rate = (col("uses") / col("total")).alias("rate")
    return (
        counts_df.join(totals_df, "lang")
        .filter(is_common)
        .select("lang", "word", rate)
        .toArrow()
    )


def _sample_excerpts(
    labelled_df: DataFrame,
    doc_counts: Mapping[str, int],
    sample_size: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    """Sample at most ``sample_size`` (lang, text) excerpts, roughly balanced across languages."""
    counts_df = create_small_df(
        labelled_df.sparkSession, doc_counts.items(), "lang string, documents long"
    )
    population = sum(doc_counts.values())
    # Scale the key by each language's document count, so all languages are sampled about equally.
    sample_key = (
        sampling_key(seed, "doc_id", "text")
        * col("documents")
        * len(doc_counts)
        / population
    )
    sample_df = bounded_sample(
        labelled_df.join(broadcast(counts_df), "lang"),
        sample_size,
        sample_key,
        population,
    )
    max_start = greatest(length("text") - excerpt_chars, lit(0)) + 1
    start = pmod(F.hash(lit(seed), "text"), max_start) + 1
    excerpts = sample_df.select(
        "lang", substring("text", start, excerpt_chars).alias("text")
    ).toArrow()
    return excerpts.sort_by([("lang", "ascending"), ("text", "ascending")])


def train_labeller(
    documents: DataFrame,
    sample_documents: int = 1200,
    excerpt_chars: int = 500,
    lexicon_words: int = 50_000,
    seed: int = 0,
) -> WordLabeller:
    """Train a word labeller on the (doc_id, text, lang) rows with non-null text and language.

    The lexicon is built from all such rows and holds at most ``lexicon_words`` per language. The
    weights are fitted on a bounded sample: one excerpt of ``excerpt_chars`` from each of at most
    ``sample_documents`` documents. If there are no labelled rows, the model has no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct languages.
    """
    labelled_df = documents.select("doc_id", "text", col("lang").cast("string"))
    labelled_df = labelled_df.filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return WordLabeller([], pa.array([], pa.string()), np.zeros((0, 0)))
    labelled_df = labelled_df.filter(col("text").isNotNull())
    languages = sorted(doc_counts)

    def encode_labels(table: pa.Table) -> np.ndarray:
        return pc.index_in(table["lang"], value_set=pa.array(languages)).to_numpy()

    common_words = _build_lexicon(labelled_df, lexicon_words)
    lexicon = common_words["word"].combine_chunks().dictionary_encode()
    frequencies = np.zeros((len(lexicon.dictionary), len(languages)), np.float32)
    frequencies[lexicon.indices.to_numpy(), encode_labels(common_words)] = common_words[
        "rate"
    ].to_numpy()
    model = WordLabeller(languages, lexicon.dictionary, frequencies)
    sample = _sample_excerpts(
        labelled_df, doc_counts, sample_documents, excerpt_chars, seed
    )
    model.fit(
        tokenize_letter_words(sample["text"].combine_chunks()),
        encode_labels(sample),
        seed,
    )
    return model


def _predict_probabilities(
    model: WordLabeller, words: arrays.TokenizedTexts
) -> tuple[pa.Array, np.ndarray]:
    """Return the language names and a word-by-language probability matrix."""
    if model.languages:
        return pa.array(model.languages), model.probabilities(words)
    return pa.array([UNDETERMINED]), np.zeros((len(words.codes), 1), np.float32)


def _summarise_languages(model: WordLabeller, texts: pa.Array) -> list:
    words = tokenize_letter_words(texts)
    languages, probs = _predict_probabilities(model, words)
    text_indices = arrays.run_indices(words.counts)
    expected_counts = scatter_add_columns(
        probs.T, np.arange(len(text_indices)), text_indices, len(texts)
    )
    scores = expected_counts.max(axis=0).astype(np.float64) / np.maximum(
        words.counts, 1
    )
    predictions = pc.if_else(
        words.counts > 0, languages.take(expected_counts.argmax(axis=0)), UNDETERMINED
    )
    is_switch = (np.diff(probs.argmax(axis=1)) != 0) & (np.diff(text_indices) == 0)
    switch_counts = np.bincount(text_indices[1:][is_switch], minlength=len(texts))
    return [predictions, scores.round(4).clip(0, 1), words.counts, switch_counts]


def _label_words(model: WordLabeller, texts: pa.Array) -> list:
    words = tokenize_letter_words(texts)
    languages, probs = _predict_probabilities(model, words)
    columns = [words.vocabulary.take(words.codes), languages.take(probs.argmax(axis=1))]
    labelled_words = pa.StructArray.from_arrays(
        [*columns, probs.max(axis=1)], ["word", "lang", "probability"]
    )
    return [arrays.to_list_array(labelled_words, words.counts)]


def _batch_bytes(model: WordLabeller) -> int:
    return _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)


def identify_languages(
    documents: DataFrame, model: WordLabeller, text: str = "text"
) -> DataFrame:
    """Add each document's dominant language, predicted from its full text alone.

    ``lang_pred`` is the language with the highest expected word count (ties are broken by name),
    and ``score`` is its expected fraction of the words. ``n_words`` counts words containing a
    letter, and ``n_switches`` counts language changes between them. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. All rows and
    other columns are preserved, and existing columns with the output names are replaced.
    """
    schema = "lang_pred string, score double, n_words long, n_switches long"
    batch_fn = partial(_summarise_languages, model)
    return with_batch_columns(
        documents, text, schema, lambda: batch_fn, _batch_bytes(model)
    )


def label_words(
    documents: DataFrame, model: WordLabeller, text: str = "text"
) -> DataFrame:
    """Add a ``words`` array with each word's lowercased letters, language and probability.

    A text without letters produces an empty array. Otherwise behaves like
    :func:`identify_languages`.
    """
    schema = "words array<struct<word: string, lang: string, probability: float>>"
    batch_fn = partial(_label_words, model)
    return with_batch_columns(
        documents, text, schema, lambda: batch_fn, _batch_bytes(model)
    )
