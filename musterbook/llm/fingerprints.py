"""Document fingerprints using one-permutation MinHash, built from native column expressions.

Each shingle is hashed once; the top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin copies the first
non-empty bin in its own probe sequence (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017). Only a few low bits per bin are stored, and comparisons correct
for the resulting chance collisions (Li and König, "b-Bit Minwise Hashing", 2010).

Each row is processed independently, so fingerprinting a table requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from musterbook.functions.columns import array_literal
from musterbook.llm.frames import split_words

DIRECT_PROBES = 8

_HASH_BITS = 63
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares hex-encoded MinHash fingerprints of ``bins * bits`` bits.

    Text is lowercased and split on ASCII whitespace. A text with fewer words than
    ``shingle_words`` is a single shingle, so null, empty and blank texts share one fingerprint.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 32
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins a power of two from 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text. The result is never null."""
        minima = self._bin_minima(self._shingle_hashes(text))
        return _let(_let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts, from 0 to 1, using their fingerprints.

        Returns exactly 1 for equal fingerprints, and null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def decode_word(fingerprint: Column, index: Column) -> Column:
            digits = substring(fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS)
            return conv(digits, 16, 10).cast("long")

        def count_nonzero_bins(xor_word: Column) -> Column:
            shifts = (shiftright(xor_word, shift) for shift in range(self.bits))
            any_bit = reduce(lambda acc, shifted: acc.bitwiseOR(shifted), shifts)
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        def count_mismatches(pair: Column) -> Column:
            xor_words = transform(
                self._word_indexes(),
                lambda i: decode_word(pair[0], i).bitwiseXOR(decode_word(pair[1], i)),
            )
            return aggregate(
                xor_words, lit(0), lambda acc, x: acc + count_nonzero_bins(x)
            )

        # For unrelated texts, each bin matches by chance with probability 2 ** -bits.
        baseline_mismatches = self.bins * (1 - 2.0**-self.bits)
        corrected = 1 - _let(array(left, right), count_mismatches) / baseline_mismatches
        return _let(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins - 1).bit_length()

    def _word_indexes(self) -> Column:
        return array_literal(range(self.bins * self.bits // _WORD_BITS), "int")

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            last_start = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
            return transform(
                sequence(lit(1), last_start),
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(word_hashes, start, self.shingle_words)),
                    64 - _HASH_BITS,
                ),
            )

        return _let(
            transform(split_words(lower(text)), lambda word: xxhash64(word)),
            hash_shingles,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin in bin order, with null for empty bins."""
        # Add each bin's maximum value as a sentinel, so every bin appears in the sorted hashes.
        value_mask = (1 << self._value_bits) - 1
        sentinels = [
            (bin_index << self._value_bits) | value_mask
            for bin_index in range(self.bins)
        ]

        def keep_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: (i == 0)
                | (value.bitwiseXOR(sorted_hashes[i - 1]) > value_mask),
            )

        sorted_hashes = sort_array(concat(hashes, array_literal(sentinels, "long")))
        minima = _let(sorted_hashes, keep_first_per_bin)
        return transform(
            minima,
            lambda value: when(value.bitwiseAND(value_mask) != value_mask, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin with the value of the first non-empty bin in its probe sequence.

        A bin probes ``DIRECT_PROBES`` hashed positions, then falls back to all bins in hash order.
        The fallback finds the first non-empty bin without scanning the empty ones.
        """

        def find_fill_value(non_empty: Column, bin_index: Column) -> Column:
            probes = [
                minima[F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(DIRECT_PROBES)
            ]
            probe_keys = transform(
                non_empty,
                lambda value: xxhash64(bin_index, shiftright(value, self._value_bits)),
            )
            min_position = _let(
                probe_keys, lambda keys: array_position(keys, array_min(keys))
            )
            return coalesce(*probes, non_empty[min_position - 1])

        return _let(
            array_compact(minima),
            lambda non_empty: transform(
                minima,
                lambda value, bin_index: coalesce(
                    value, find_fill_value(non_empty, bin_index)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def hash_to_low_bits(bin_index: Column) -> Column:
            # Salt with the bin index so collisions stay independent when bins share a copied value.
            return xxhash64(bin_index, values[bin_index]).bitwiseAND(
                (1 << self.bits) - 1
            )

        def encode_word(index: Column) -> Column:
            fields = (
                shiftleft(
                    hash_to_low_bits(index * bins_per_word + offset), offset * self.bits
                )
                for offset in range(bins_per_word)
            )
            return lpad(F.hex(reduce(operator.add, fields)), _WORD_DIGITS, "0")

        return lower(array_join(transform(self._word_indexes(), encode_word), ""))


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, replacing any column of that name.

    Null text is treated as empty, and long text is never truncated. All rows, including
    duplicates, and all other columns are preserved. An empty input produces an empty result.
    """
    return documents.withColumn(name, fingerprinter.fingerprint(col(text)))
