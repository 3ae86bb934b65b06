"""SentencePiece encoding via a lookup table of deduplicated chunks, and decoding.

SentencePiece marks whitespace with ``▁``. If no piece contains this marker after another
character, no piece can span a word boundary, so a *chunk* (a run of markers and the following word)
is always tokenized the same way. Encoding therefore has three steps:

1. Each block of documents is dictionary-encoded into its distinct chunks and a layout that maps
   each position to a chunk.
2. The chunks are shuffled into the shards of a corpus-wide table, where each is tokenized once.
3. The token ids are joined back to their block and reassembled using its layout.

Each word is shuffled once per block regardless of its frequency, so there are no hot keys, and the
full text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from musterbook.llm import arrays
from musterbook.llm.arrays import TokenizedTexts
from musterbook.llm.frames import read_tokenizer_file, with_batch_columns
from musterbook.workspace import task_count

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 12 << 20
# With more shards, a block would send too few chunks to each to justify the per-row overhead.
MAX_DEFAULT_SHARDS = 8192
WORD_BOUNDARY_MARKER = "▁"

# These delimiters cannot occur in the data: 0xFF is invalid UTF-8, and token ids are non-negative.
_CHUNK_END = b"\xff"
_IDS_END = -1


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def validate_chunkable(processor: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if the model's tokenization of a chunk may depend on adjacent chunks."""
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    if cross_word_piece := next(
        (
            piece
            for piece in pieces
            if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        ),
        None,
    ):
        raise ValueError(f"the piece {cross_word_piece!r} crosses a white space mark")
    if processor.normalize("a") != f"{WORD_BOUNDARY_MARKER}a":
        raise ValueError("the model must put a white space mark before the first word")


def split_chunks(processor: SentencePieceProcessor, texts: pa.Array) -> TokenizedTexts:
    """Apply the model's normalization, then split texts before each run of boundary markers."""
    normalized = [
        processor.normalize(text or "").encode()
        for text in arrays.to_python_list(texts)
    ]
    text_offsets = arrays.offsets(np.fromiter(map(len, normalized), np.int64))
    data = np.frombuffer(b"".join(normalized), np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_pos = np.flatnonzero(data == marker[0])
    marker_pos = marker_pos[
        (data[marker_pos + 1] == marker[1]) & (data[marker_pos + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_pos] = True
    is_boundary[marker_pos + len(marker)] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return TokenizedTexts.index(chunks, np.diff(np.searchsorted(offsets, text_offsets)))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd after splitting them into byte planes."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i4").ravel()


class _DocumentBlock:
    """A block of consecutive documents, with its chunks and the shard of each distinct chunk."""

    def __init__(
        self, batch: pa.RecordBatch, processor: SentencePieceProcessor, shards: int
    ):
        self.doc_ids = batch["doc_id"]
        self.chunks = split_chunks(processor, batch["text"])
        hashes = arrays.hash_strings(self.chunks.vocabulary)
        self.shard_of = (hashes % np.uint64(shards)).astype(np.int32)
        # The block key is a content hash, so it is stable across task retries.
        self.name = xxhash.xxh3_128_digest(
            str(self.doc_ids.to_pylist()).encode() + hashes.data
        )

    def layout(self) -> pa.RecordBatch:
        doc_counts = np.array([len(self.doc_ids)])
        return pa.record_batch(
            {
                "block": [self.name],
                "doc_ids": arrays.to_list_array(self.doc_ids, doc_counts),
                "counts": [_compress_ints(self.chunks.counts)],
                "codes": [_compress_ints(self.chunks.codes)],
                "shard_of": [_compress_ints(self.shard_of)],
            }
        )

    def requests(self) -> pa.RecordBatch:
        """Return one row per shard, containing the block's chunks assigned to that shard."""
        sorted_chunks = self.chunks.vocabulary.take(
            np.argsort(self.shard_of, kind="stable")
        )
        chunks = arrays.to_python_list(sorted_chunks.cast(pa.large_binary()))
        shards, sizes = np.unique(self.shard_of, return_counts=True)
        payloads = [
            zstandard.compress(_CHUNK_END.join(chunks[start : start + size]), 1)
            for start, size in zip(arrays.offsets(sizes), sizes)
        ]
        return pa.record_batch(
            {
                "block": pa.array([self.name] * len(shards), pa.binary()),
                "shard": shards,
                "chunks": pa.array(payloads, pa.binary()),
            }
        )


def _encode_chunks(
    processor: SentencePieceProcessor, chunks: list[bytes]
) -> Iterator[bytes]:
    """Yield each chunk's token ids as packed 32-bit integers, terminated by ``_IDS_END``."""
    # Strip the leading marker: the model adds it back, unless the chunk is only that marker.
    words = [chunk.decode()[1:] for chunk in chunks]
    marker_only_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]
    for ids in processor.encode(words, num_threads=1) if words else ():
        yield np.array([*(ids or marker_only_ids), _IDS_END], "<i4").tobytes()


def _encode_shard_requests(
    processor: SentencePieceProcessor, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a shard's requests batch by batch, caching the token ids of each distinct chunk."""
    cache: dict[bytes, bytes] = {}
    for batch in requests:
        responses = []
        for payload in batch["chunks"]:
            chunks = zstandard.decompress(payload.as_py()).split(_CHUNK_END)
            uncached = [chunk for chunk in chunks if chunk not in cache]
            cache.update(zip(uncached, _encode_chunks(processor, uncached)))
            responses.append(
                zstandard.compress(b"".join(map(cache.__getitem__, chunks)), 1)
            )
        ids = pa.array(responses, pa.binary())
        yield pa.record_batch(
            {"block": batch["block"], "shard": batch["shard"], "ids": ids}
        )


def _assemble_block(
    layouts: pa.Table, responses: pa.Table, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.Table:
    """Rebuild each document's token ids from a block's chunks. Duplicate blocks share one key."""
    counts, codes, shard_ids = (
        _decompress_ints(layouts[name][0].as_py())
        for name in ("counts", "codes", "shard_of")
    )
    by_shard = dict(zip(responses["shard"].to_pylist(), responses["ids"].to_pylist()))
    delimited_ids = b"".join(
        zstandard.decompress(by_shard[shard]) for shard in sorted(by_shard)
    )
    # Append the document prefix and suffix as two extra entries in the block's lookup table.
    special_ids = np.array([*prefix_ids, _IDS_END, *suffix_ids, _IDS_END], np.int32)
    ids = np.concatenate([np.frombuffer(delimited_ids, "<i4"), special_ids])
    lengths = np.diff(np.flatnonzero(ids == _IDS_END), prepend=-1) - 1
    if len(lengths) != len(shard_ids) + 2:
        raise RuntimeError("the documents changed while they were being encoded")

    indices = np.argsort(np.argsort(shard_ids, kind="stable"))[codes]
    bounds = np.repeat(arrays.offsets(counts), 2)[1:-1]
    indices = np.insert(
        indices, bounds, np.tile([len(shard_ids), len(shard_ids) + 1], len(counts))
    )
    ordered_ids = arrays.to_list_array(ids[ids != _IDS_END], lengths).take(indices)
    doc_offsets = ordered_ids.offsets.take(arrays.offsets(counts + 2))
    documents = pa.table(
        {
            "doc_id": layouts["doc_ids"][0].values,
            "ids": pa.ListArray.from_arrays(doc_offsets, ordered_ids.values),
        }
    )
    return pa.concat_tables([documents] * layouts.num_rows)


def _decode_id_lists(
    processor: SentencePieceProcessor, id_lists: pa.Array | pa.ChunkedArray
) -> pa.Array:
    def decode_ids(ids: pa.ListScalar) -> str:
        non_null_ids = ids.values.drop_null() if ids.is_valid else ()
        return (
            processor.decode(non_null_ids.to_numpy().tolist())
            if len(non_null_ids)
            else ""
        )

    return pa.array(map(decode_ids, id_lists), pa.string())


def encode(
    documents: DataFrame,
    model_file: str | None = None,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode (doc_id, text) rows as (doc_id, ids), exactly matching the sentencepiece library.

    Null text is treated as empty and gets only the requested BOS and EOS ids. Duplicate rows and
    rows with a null id are encoded normally, other columns are ignored, and empty input gives an
    empty result. ``documents`` is read twice and must be deterministic.

    ``round_trip`` adds the same column as :func:`decode`, computed in the tasks that already hold
    the ids.

    The chunk table is split into ``shards`` shards, and a task holds one at a time. The default is
    one shard per shuffle partition, up to ``MAX_DEFAULT_SHARDS``.
    """
    model = read_tokenizer_file(model_file, DEFAULT_MODEL)
    validate_chunkable(processor := _load_processor(model))
    prefix_ids = [processor.bos_id()] * add_start
    suffix_ids = [processor.eos_id()] * add_end
    if min(prefix_ids + suffix_ids, default=0) < 0:
        raise ValueError("the model has no such start or end id")
    shards = shards or min(task_count(documents.sparkSession), MAX_DEFAULT_SHARDS)

    def iter_blocks(batches):
        processor = _load_processor(model)
        for batch in batches:
            for batch_slice in arrays.slice_by_bytes(batch, block_bytes):
                yield _DocumentBlock(batch_slice, processor, shards)

    def encode_shard(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard_requests(_load_processor(model), requests)

    def assemble(layouts, responses):
        encoded = _assemble_block(layouts, responses, prefix_ids, suffix_ids)
        if not round_trip:
            return encoded
        return encoded.append_column(
            "decoded", _decode_id_lists(_load_processor(model), encoded["ids"])
        )

    # Sort so that blocks are deterministic regardless of the row order within a partition.
    texts_df = documents.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    layouts_df = texts_df.mapInArrow(
        lambda batches: map(_DocumentBlock.layout, iter_blocks(batches)),
        f"block binary, doc_ids array<{id_type}>, counts binary, codes binary, shard_of binary",
    )
    requests_df = texts_df.mapInArrow(
        lambda batches: map(_DocumentBlock.requests, iter_blocks(batches)),
        "block binary, shard int, chunks binary",
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        encode_shard, "block binary, shard int, ids binary"
    )
    decoded_field = ", decoded string" if round_trip else ""
    return (
        layouts_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(assemble, f"doc_id {id_type}, ids array<int>{decoded_field}")
    )


def decode(
    encoded_df: DataFrame, model_file: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a ``decoded`` column, overwriting any existing one.

    Control ids, null ids and null or empty lists produce no text. All rows and other columns are
    preserved.
    """
    model = read_tokenizer_file(model_file, DEFAULT_MODEL)

    def create_decoder():
        processor = _load_processor(model)
        return lambda id_lists: [_decode_id_lists(processor, id_lists)]

    return with_batch_columns(encoded_df, ids_col, "decoded string", create_decoder)
