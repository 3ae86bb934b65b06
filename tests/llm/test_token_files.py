"""Tests that token files match the reference tokenizer and are readable as plain Arrow files."""

import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from musterbook.llm import queries, text_encoder, token_files
from musterbook.llm.frames import read_tokenizer_file
from musterbook.llm.text_encoder import TextEncoder
from musterbook.llm.token_files import BatchLayout, TokenSequences
from musterbook.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    read_column,
    create_texts_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import sort_rows, rows_of


def read_tokenizer_json(name: str = token_files.DEFAULT_TOKENIZER) -> str:
    return read_tokenizer_file(None, name).decode()


def reference_token_ids(
    texts, name: str = token_files.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write short sequences in small batches; return the directory and expected (doc_id, ids)."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
    ]
    rows = [*zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts)]
    rows += [rows[40], (rows[41][0], 'the end id is a " within'), (None, "no id")]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, TEXTS_SCHEMA), "shard", "_key"
    ).repartition(5)
    output_dir = str(tmp_path_factory.mktemp("tokens") / "a b")
    token_files.write_token_files(
        docs_df, output_dir, 1, layout=BatchLayout(16, 4, pad_id=1)
    )
    doc_ids, texts = zip(*sort_rows(rows))
    return output_dir, [
        (doc_id, [*tokens, 1])
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
    ]


@pytest.mark.parametrize("name", [token_files.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(text_encoder, "REMEMBERED_WORDS", 30)
    encoder = TextEncoder(read_tokenizer_json(name))
    rng = random.Random(1)
    assert encoder._treats_words_alone == (name == token_files.DEFAULT_TOKENIZER)
    alphabet = [*"aB's \n\t\x0b\x1c\x85\xa0\u0301\u030cJΣ1.,!</w>é", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS[:-1],
            *("".join(rng.choices(alphabet, k=30)) for _ in range(300)),
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts, name
        )


def test_documents_round_trip_in_id_order(spark, written):
    output_dir, expected = written
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = rows_of(
        token_files.read_documents(spark, output_dir).select("start", "doc_id", "ids")
    )
    assert actual == [
        (offset, *document) for offset, document in zip(offsets, expected)
    ]


def test_sequences_support_zero_copy_random_access(written):
    output_dir, expected = written
    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    views = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in views} == {
        (16, 16, pa.uint16())
    }
    unpadded = chain.from_iterable(ids.filter(mask).to_pylist() for ids, mask in views)
    assert [*unpadded] == [token for _, ids in expected for token in ids]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    token_files.write_token_files(create_texts_df(spark, []), str(tmp_path), 1)
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        token_files.write_token_files(create_texts_df(spark, ["a"]), str(tmp_path), 1)


def test_token_id_above_uint16_range_widens_dtype(spark, tmp_path):
    token_files.write_token_files(
        create_texts_df(spark, [None]), str(tmp_path), end_id=70_000
    )
    assert rows_of(token_files.read_documents(spark, str(tmp_path))) == [
        (0, 0, [70_000])
    ]


def test_query_returns_offsets_and_checksums(spark, small_data):
    documents = sorted(
        zip(
            *(read_column(small_data, "documents", name) for name in ("doc_id", "text"))
        )
    )
    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(text for _, text in documents)
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    assert rows_of(queries.token_file_contents(spark, small_data)) == [
        (doc_id, offset, len(ids), zlib.crc32(ids.tobytes()))
        for (doc_id, _), offset, ids in zip(documents, offsets, encoded)
    ]
