"""Compute shingle sets and SuperMinHash signatures for batches of texts.

In SuperMinHash (Ertl, 2017), each element generates its own permutation of the signature slots and
assigns the j-th slot the candidate value j + u, with u uniform in [0, 1). Each element therefore
ranks first in only one slot, and this negative correlation lowers the variance of similarity
estimates. A slot filled at one rank cannot be updated at a later rank, so processing of a set can
stop once all its slots are filled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from musterbook.llm import arrays
from musterbook.llm.arrays import TokenizedTexts, splitmix64

# The SplitMix64 increment, used to advance each element's random number stream.
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNFILLED = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_ELEMENTS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent`` per cent. A pair with similarity s matches in none of the ``bands``
    (a false negative) with probability about ``(1 - s ** band_slots) ** bands``: with the defaults,
    2 in a million at 0.75 and 5 in a billion at 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold given an overlap and two set sizes, as arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    tokens = TokenizedTexts.split(pc.ascii_lower(texts))
    token_hashes = arrays.hash_strings(tokens.vocabulary)[tokens.codes]
    # Pad short texts to a full shingle so that one rolling window can process the whole batch.
    padding = np.where(
        tokens.counts > 0, np.maximum(shingle_size - tokens.counts, 0), 0
    )
    token_hashes = np.insert(
        token_hashes, np.repeat(np.cumsum(tokens.counts), padding), 0
    )
    shingle_hashes = token_hashes
    for shift in range(1, shingle_size):
        shingle_hashes = splitmix64(shingle_hashes[:-1]) + token_hashes[shift:]
    offsets = arrays.offsets(tokens.counts + padding).tolist()
    return [
        _deduplicate_sorted(shingle_hashes[start : max(start, stop - shingle_size + 1)])
        for start, stop in pairwise(offsets)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, holders: np.ndarray
) -> None:
    """Update ``signatures`` in place, one rank at a time, until no element can lower a slot value.

    ``holders`` contains the signature row index of each element.
    """
    slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * slots
    rng_states = splitmix64(elements)
    for rank in range(slots):
        rng_states = rng_states + _STREAM_STEP
        random_bits = splitmix64(rng_states)
        # One Fisher-Yates shuffle step selects each element's slot for this rank.
        scaled_draws = (random_bits >> _FRACTION_BITS).astype(np.int64) * (slots - rank)
        swap_indices = row_offsets + rank + (scaled_draws >> (64 - _FRACTION_BITS))
        selected_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        values = np.uint64(rank << _FRACTION_BITS) | random_bits & np.uint64(
            (1 << _FRACTION_BITS) - 1
        )
        np.minimum.at(signatures.reshape(-1), holders * slots + selected_slots, values)
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[holders]
        if not is_active.any():
            return
        if not is_active.all():
            row_offsets = row_offsets[is_active]
            rng_states = rng_states[is_active]
            holders = holders[is_active]


def super_minhash(shingle_sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Return one signature row of ``slots`` values per set.

    The probability that two signatures match in a slot is the Jaccard similarity of their sets.
    """
    signatures = np.full((len(shingle_sets), slots), _UNFILLED, np.uint64)
    elements = np.concatenate(shingle_sets)
    set_indices = arrays.run_indices(np.fromiter(map(len, shingle_sets), np.int64))
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_indices[chunk][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[chunk], set_indices[chunk] - first
        )
    return signatures


def sketch_texts(texts: pa.Array, similarity: Similarity) -> list:
    """Return columns with each text's shingle count, 128-bit shingle set digest and LSH band keys."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = super_minhash(shingle_sets, similarity.bands * similarity.band_slots)
    band_keys = np.arange(similarity.bands, dtype=np.uint64) * _STREAM_STEP
    for slot in range(similarity.band_slots):
        band_keys = splitmix64(band_keys + signatures[:, slot :: similarity.band_slots])
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        arrays.to_list_array(
            band_keys.view(np.int64).ravel(),
            np.full(len(shingle_sets), similarity.bands),
        ),
    ]


def list_shingles(texts: pa.Array, similarity: Similarity) -> list:
    """Return a single column with the full shingle set of each text."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    return [arrays.to_list_array(np.concatenate(shingle_sets).view(np.int64), sizes)]
