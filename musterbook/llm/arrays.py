"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_by_bytes[T: (pa.Array, pa.RecordBatch)](
    values: T, max_bytes: int
) -> Iterator[T]:
    """Yield consecutive non-empty slices up to ``max_bytes``; a larger row gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        midpoint = len(values) // 2
        yield from slice_by_bytes(values.slice(0, midpoint), max_bytes)
        yield from slice_by_bytes(values.slice(midpoint), max_bytes)
    elif len(values):
        yield values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the last run's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    run_offsets = offsets(lengths)
    return np.arange(run_offsets[-1]) - np.repeat(run_offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_int32_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of integers to an Arrow ``list<int32>`` array."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return to_list_array(
        np.fromiter(chain.from_iterable(rows), np.int32, lengths.sum()), lengths
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = to_python_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` holds one ``vocabulary`` index per word, flattened across texts, and ``counts``
    holds the number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def index(cls, words: pa.Array, counts: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts)
        return cls.index(
            word_lists.flatten(), list_lengths(word_lists)
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return TokenizedTexts(encoded.dictionary, codes, self.counts)._without_empty()

    def _without_empty(self) -> TokenizedTexts:
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.vocabulary, "").as_py()
        )
        empty_counts = np.diff(np.searchsorted(empty_indices, offsets(self.counts)))
        return TokenizedTexts(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.counts - empty_counts,
        )
