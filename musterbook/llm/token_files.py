"""Store token ids on disk as Arrow files of fixed-length sequences.

Documents are tokenized in id order, each followed by an end-of-document token, and the tokens are
packed into fixed-length sequences. A *shard* is an Arrow IPC file (a stream of record batches with
an index in its footer) written by a single task. It has one row per sequence:

``input_ids``
    fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary
``mask``
    fixed-size list of booleans, false for the padding in a shard's last sequence
``doc_ids``, ``doc_starts``
    the ids and start offsets of the documents that begin in this sequence

Batches are uncompressed and equally sized, so a sequence can be located from its index and read
zero-copy from a memory map. ``manifest.json`` lists the shards and is written last.
"""

from __future__ import annotations

import bisect
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from musterbook.llm import arrays
from musterbook.llm.frames import compute_range_bounds, read_tokenizer_file
from musterbook.llm.text_encoder import TextEncoder
from musterbook.operators.ordering import with_count_below
from musterbook.operators.rows import create_small_df
from musterbook.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MANIFEST_FILE = "manifest.json"
DOCUMENTS_PER_SHARD = 25_000

_TEXT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class BatchLayout:
    """Dimensions and padding token of the record batches in a token folder."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    pad_id: int = 0


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_starts: np.ndarray, layout: BatchLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.pad_id)
    doc_counts = np.bincount(doc_starts // length, minlength=len(padded) // length)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "doc_ids": arrays.to_list_array(doc_ids, doc_counts),
            "doc_starts": arrays.to_list_array(
                (doc_starts % length).astype(np.int32), doc_counts
            ),
        }
    )


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    id_dtype: type,
    layout: BatchLayout,
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of (document ids, token ids) into record batches, padding the last one."""
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.zeros(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    starts = np.zeros(0, np.int64)
    for new_doc_ids, tokens in encoded:
        lengths = arrays.list_lengths(tokens)
        new_ids = np.insert(
            tokens.flatten().to_numpy().astype(id_dtype), np.cumsum(lengths), end_id
        )
        starts = np.concatenate([starts, len(ids) + arrays.offsets(lengths + 1)[:-1]])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= capacity:
            num_docs = int(np.searchsorted(starts, capacity))
            yield _build_sequence_batch(
                ids[:capacity], doc_ids[:num_docs], starts[:num_docs], layout
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[num_docs:]
            starts = starts[num_docs:] - capacity
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, starts, layout)


def _write_shard(uri: str, name: str, batches: Iterator[pa.RecordBatch]) -> int:
    """Write a shard to a temporary file, rename it once complete, and return its token count."""
    if (batch := next(batches, None)) is None:
        return 0
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    tmp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    num_tokens = 0
    with file_system.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            num_tokens += batch["mask"].flatten().true_count
            batch = next(batches, None)
    file_system.move(tmp_path, f"{folder}/{name}")
    return num_tokens


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    layout: BatchLayout = BatchLayout(),
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize (doc_id, text) rows and write the token ids to a new ``folder`` in ``doc_id`` order.

    The folder must be accessible to PyArrow on every executor. Null text is treated as empty and
    produces only ``end_id``. Null ids sort first, rows with the same id are ordered by text, and
    duplicates are kept. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = files.qualified_uri(spark, folder)
    tokenizer_json = read_tokenizer_file(tokenizer_file, DEFAULT_TOKENIZER).decode()
    max_id = max(
        *Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id, layout.pad_id
    )
    id_dtype = np.uint16 if max_id < 1 << 16 else np.uint32

    def write_partition(batches):
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        chunks = (
            chunk
            for batch in batches
            for chunk in arrays.slice_by_bytes(batch, _TEXT_BATCH_BYTES)
        )
        encoded = ((chunk["doc_id"], encoder.encode(chunk["text"])) for chunk in chunks)
        name = f"shard-{TaskContext.get().partitionId():05d}.arrow"
        if num_tokens := _write_shard(
            uri, name, _pack_sequences(encoded, end_id, id_dtype, layout)
        ):
            yield pa.record_batch({"name": [name], "tokens": [num_tokens]})

    texts = documents.select(col("doc_id").cast("long"), "text")
    num_docs = texts.count()
    target_shards = max(
        math.ceil(num_docs / documents_per_shard), spark.sparkContext.defaultParallelism
    )
    range_bounds = compute_range_bounds(texts.select("doc_id"), target_shards, num_docs)
    shard_sizes = (
        with_count_below(
            texts, "shard", col("doc_id"), [str(bound) for bound in range_bounds]
        )
        .repartitionById(len(range_bounds) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "name string, tokens long")
    )
    manifest = {"layout": asdict(layout), "shards": dict(sorted(shard_sizes.collect()))}
    files.create_text_file(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )


def _open_shard(uri: str, name: str) -> pa.ipc.RecordBatchFileReader:
    file_system, folder = FileSystem.from_uri(uri)
    path = f"{folder}/{name}"
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    )


def _read_shard_documents(
    reader: pa.ipc.RecordBatchFileReader, offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents, buffering each batch's last one as it may continue in the next."""
    ids = np.zeros(0, "<i4")
    doc_ids = pa.array([], pa.int64())
    starts = np.zeros(0, np.int64)
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        row_indices = arrays.run_indices(arrays.list_lengths(batch["doc_starts"]))
        batch_starts = (
            row_indices * batch["mask"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        starts = np.concatenate([starts, len(ids) + batch_starts])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        unpadded = batch["input_ids"].flatten().filter(batch["mask"].flatten())
        ids = np.concatenate([ids, unpadded.to_numpy().astype("<i4")])
        if batch_index == reader.num_record_batches - 1:
            starts = np.append(starts, len(ids))
        if num_complete := len(starts) - 1:
            token_lists = arrays.to_list_array(ids[: starts[-1]], np.diff(starts))
            columns = {
                "doc_id": doc_ids[:num_complete],
                "start": offset + starts[:-1],
                "ids": token_lists,
            }
            yield pa.record_batch(columns)
            offset = offset + starts[-1]
            ids = ids[starts[-1] :]
            doc_ids = doc_ids[num_complete:]
            starts = np.zeros(1, np.int64)


def _ids_as_bytes(documents: pa.RecordBatch) -> pa.RecordBatch:
    ids = documents["ids"]
    buffers = [None, pa.py_buffer(4 * ids.offsets.to_numpy()), ids.values.buffers()[1]]
    return documents.set_column(
        2, "ids", pa.Array.from_buffers(pa.binary(), len(ids), buffers)
    )


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read (doc_id, start, ids) from a folder of token files, using one task per shard.

    ``start`` is the document's global token offset. ``ids`` ends with the end-of-document token;
    it is an array or, with ``as_bytes``, a binary value of little-endian 32-bit integers.
    """
    uri = files.qualified_uri(spark, folder)
    shard_sizes = json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))[
        "shards"
    ]
    shard_offsets = arrays.offsets(np.array([*shard_sizes.values()], np.int64)).tolist()
    shards = create_small_df(
        spark,
        zip(range(len(shard_sizes)), shard_sizes, shard_offsets),
        "shard int, name string, first long",
    )

    def read_partition(batches):
        for shard in (row for batch in batches for row in batch.to_pylist()):
            documents = _read_shard_documents(
                _open_shard(uri, shard["name"]), shard["first"]
            )
            yield from map(_ids_as_bytes, documents) if as_bytes else documents

    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return shards.repartitionById(max(len(shard_sizes), 1), "shard").mapInArrow(
        read_partition, schema
    )


class TokenSequences:
    """Random-access dataset of the sequences under an absolute path or URI, for training loops."""

    def __init__(self, folder: str):
        file_system, path = FileSystem.from_uri(folder)
        with file_system.open_input_stream(f"{path}/{MANIFEST_FILE}") as source:
            manifest = json.loads(source.read())
        self.layout = BatchLayout(**manifest["layout"])
        self._folder = folder
        self._names = list(manifest["shards"])
        token_counts = np.array([*manifest["shards"].values()], np.int64)
        self._firsts = arrays.offsets(
            -(-token_counts // self.layout.sequence_length)
        ).tolist()
        self._opened: dict[int, pa.ipc.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and mask, as zero-copy views if the folder is local."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = bisect.bisect_right(self._firsts, index) - 1
        if shard not in self._opened:
            self._opened[shard] = _open_shard(self._folder, self._names[shard])
        batch_index, row = divmod(
            index - self._firsts[shard], self.layout.sequences_per_batch
        )
        batch = self._opened[shard].get_batch(batch_index)
        return batch["input_ids"][row].values, batch["mask"][row].values
