"""Encode batches of text with the ``tokenizers`` library, caching token ids per word."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from musterbook.llm import arrays
from musterbook.llm.arrays import TokenizedTexts

REMEMBERED_WORDS = 1 << 20

_TEXTS_PER_CALL = 1024
_PUNCTUATION = ".,;:!?"
# If this text gives the same ids whole and word by word, the tokenizer encodes words independently.
_PROBE = (
    " It 's  the end,\tof; the\r\nline... Mr. Li: 4 2 ).\x0b\x0cwhy? no! of course?! "
)


def _concat_word_ids(ids: pa.ListArray, words: TokenizedTexts) -> pa.ListArray:
    """Build each text's token ids by concatenating the ``ids`` of its vocabulary words."""
    ordered_ids = ids.take(words.codes)
    text_offsets = ordered_ids.offsets.take(arrays.offsets(words.counts))
    return pa.ListArray.from_arrays(text_offsets, ordered_ids.values)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space before a word's last character if it is punctuation after an ASCII letter."""
    words = words.cast(pa.string())
    stems = pc.utf8_slice_codeunits(words, 0, -1)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    follows_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    should_split = pc.and_(
        follows_letter, pc.is_in(last_chars, pa.array([*_PUNCTUATION]))
    )
    return pc.if_else(
        should_split, pc.binary_join_element_wise(stems, last_chars, " "), words
    )


class TextEncoder:
    """Encodes texts using a tokenizer's JSON definition, without adding special tokens.

    A tokenizer that drops whitespace and splits on punctuation encodes each word independently. In
    that case words are encoded once and cached, which gives the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = arrays.to_int32_list_array([])
        self._ignores_case = self._encode_each(["The A"]).equals(
            self._encode_each(["the a"])
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [_PROBE, *(token.content for token in added_tokens)]
        wordwise_ids = self._encode_by_word(pa.array(probes))
        self._treats_words_alone = wordwise_ids.equals(self._encode_each(probes))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        if self._treats_words_alone:
            return self._encode_by_word(texts)
        batches = batched(arrays.to_python_list(texts.fill_null("")), _TEXTS_PER_CALL)
        return pa.concat_arrays([*map(self._encode_each, batches)])

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.split(texts)
        parts = TokenizedTexts.split(_split_trailing_punctuation(words.vocabulary))
        if self._ignores_case:
            cased = parts.vocabulary
            lowercased = pc.ascii_lower(parts.vocabulary)
            parts = parts.respelled(
                pc.if_else(pc.ascii_is_alpha(cased), lowercased, cased)
            )
        return _concat_word_ids(
            _concat_word_ids(self._look_up(parts.vocabulary), parts), words
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached early, so evict the newest entries.
        cached_words = [self._words[:REMEMBERED_WORDS]]
        ids = [self._word_ids[:REMEMBERED_WORDS]]
        matches = pc.index_in(cached_words[0], value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, cached_words)) + np.arange(len(misses))
            cached_words.append(words.take(misses))
            ids += map(
                encode,
                batched(arrays.to_python_list(cached_words[-1]), _TEXTS_PER_CALL),
            )
        self._words, self._word_ids = pa.concat_arrays(cached_words), pa.concat_arrays(
            ids
        )
        return self._word_ids.take(cache_indices)

    def _encode_together(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words as one string for speed, provided each yields one end-of-word token."""
        ids = self._encode_each([" ".join(words)]).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return arrays.to_list_array(ids, np.diff(word_ends, prepend=-1))

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return arrays.to_int32_list_array([encoding.ids for encoding in encodings])
