"""Tests that encoding via the chunk table matches the sentencepiece library."""

import hashlib
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from musterbook.llm import queries, sentence_pieces
from musterbook.llm.frames import read_tokenizer_file
from musterbook.llm.sentence_pieces import (
    validate_chunkable,
    decode,
    encode,
    split_chunks,
)
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    read_column,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import sort_rows, rows_of


@pytest.fixture(scope="module")
def library():
    model = read_tokenizer_file(None, sentence_pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_proto=model)


def test_consecutive_space_markers_attach_to_next_word(library):
    chunks = split_chunks(library, pa.array(["a  b a ", None, " ", "c\nd"]))
    chunk_texts = chunks.vocabulary.take(chunks.codes).to_pylist()
    assert chunk_texts == ["▁a", "▁▁b", "▁a", "▁", "▁▁", "▁c\nd"]
    assert chunks.counts.tolist() == [4, 0, 1, 1] and len(chunks.vocabulary) == 5


@pytest.mark.parametrize("shards, block_bytes", [(1, 10**7), (7, 600)])
def test_encode_and_decode_match_sentencepiece(spark, library, shards, block_bytes):
    rng = random.Random(0)
    alphabet = [*"   ▁\n\tthe1é🦊\xe2─", " " * 17, "ing"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=n % 25)) for n in range(500)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "a second text"), (4, "a")]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, TEXTS_SCHEMA), "ids", "block"
    )
    encoded_df = encode(docs_df, add_start=True, shards=shards, block_bytes=block_bytes)
    expected = [(doc_id, [1, *library.encode(text or ""), 2]) for doc_id, text in rows]
    assert rows_of(decode(encoded_df)) == sort_rows(
        (*row, library.decode(row[1])) for row in expected
    )


@pytest.mark.parametrize("text", ["one two", None])
def test_duplicate_rows_are_preserved_across_blocks(spark, library, text):
    encoded_df = encode(
        create_small_df(spark, [(1, text)] * 64, TEXTS_SCHEMA),
        add_end=False,
        block_bytes=1,
    )
    sequence_counts = Counter(tuple(ids) for _, ids in rows_of(encoded_df))
    assert sequence_counts == {tuple(library.encode(text or "")): 64}


def test_empty_and_null_inputs(spark):
    assert decode(encode(create_texts_df(spark, []))).isEmpty()
    ids_df = create_small_df(spark, [(None,), ([],), ([None, 2],)], "ids array<int>")
    assert (
        rows_of(decode(add_conflicting_columns(ids_df, "decoded")).select("decoded"))
        == [("",)] * 3
    )


def test_rejects_model_with_pieces_spanning_word_boundaries():
    model = SimpleNamespace(
        vocab_size=lambda: 2, id_to_piece=["▁▁", "▁of▁the"].__getitem__
    )
    with pytest.raises(ValueError, match="of▁the"):
        validate_chunkable(model)


def test_query_returns_hashes_of_ids_and_decoded_text(spark, library, small_data):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in zip(
        *(read_column(small_data, "documents", name) for name in ("doc_id", "text"))
    ):
        ids = library.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.piece_round_trips(spark, small_data)) == sorted(expected)
