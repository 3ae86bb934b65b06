"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language sums the weights of its hashed prefixes, suffixes, character
n-grams and lexicon entry. Learned transition scores link adjacent words, and the forward-backward
algorithm combines both into a marginal probability per word and language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm import arrays
from musterbook.llm.arrays import TokenizedTexts
from musterbook.llm.sequences import Adam, BidirectionalLayout, scatter_add_columns

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Mean span length and sequence length, in words, of the synthetic code-switched training data.
_RUN_WORDS, _SEQUENCE_WORDS = 12, 64
_ITERATIONS = 30
_LEARNING_RATE = 0.06
_DECAY = 0.1
# The few transition weights must grow large, so scale them to raise their effective learning rate.
_TRANSITION_SCALE = 3.0
_MIN_SCORE = -30.0

Features = Iterable[tuple[np.ndarray, np.ndarray]]


def tokenize_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, lowercase, strip non-letters and drop words left empty."""
    words = TokenizedTexts.split(texts)
    lowered = pc.utf8_lower(words.vocabulary)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowered))
    letters = pc.replace_substring_regex(lowered.filter(has_non_letters), r"\PL+", "")
    return words.respelled(pc.replace_with_mask(lowered, has_non_letters, letters))


def spelling_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashed feature IDs, word IDs) for each type of character n-gram and affix."""
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(arrays.to_python_list(vocabulary)).encode("utf-32-le"), "<u4"
    )
    word_ids = arrays.run_indices(lengths)
    starts = arrays.offsets(lengths)

    def hash_features(ngrams: np.ndarray, feature_type: int) -> np.ndarray:
        return (ngrams + np.uint32(feature_type << 24)) * np.uint32(0x9E3779B1) >> (
            32 - FEATURE_BITS
        )

    ngrams = code_points
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        if size <= MAX_NGRAM_LENGTH:
            within_word = word_ids[: len(ngrams)] == word_ids[size - 1 :]
            yield hash_features(ngrams[within_word], 0), word_ids[: len(ngrams)][
                within_word
            ]
        eligible_ids = np.flatnonzero(lengths >= size)
        yield hash_features(ngrams[starts[eligible_ids]], 1), eligible_ids
        yield hash_features(ngrams[starts[eligible_ids + 1] - size], 2), eligible_ids
        ngrams = ngrams[:-1] * np.uint32(1_000_003) + code_points[size:]


def _normalise(weights: np.ndarray) -> np.ndarray:
    weights /= weights @ np.ones((weights.shape[-1], 1), weights.dtype)
    return weights


class Lattice:
    """Forward-backward inference over concatenated sequences of the given ``lengths``.

    ``emissions`` holds positive potentials, with one row per token and one column per label.
    ``transitions[i, j]`` is the potential for label j following label i.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        layout = BidirectionalLayout(lengths)
        messages = layout.pack(emissions, emissions)
        stacked_transitions = np.stack([transitions, transitions.T])
        for prev_step, step in zip(layout.slices, layout.slices[1:]):
            current = messages[:, step]
            current *= (
                messages[:, prev_step.start : prev_step.start + current.shape[1]]
                @ stacked_transitions
            )
            _normalise(current)
        self._forward, self._backward = layout.unpack(messages)
        self._factors = emissions
        self._moves = transitions
        self._lengths = lengths

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _normalise(self._forward / self._factors * self._backward)

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all sequences."""
        next_indices = np.flatnonzero(arrays.run_positions(self._lengths))
        alpha = self._forward[next_indices - 1]
        beta = self._backward[next_indices]
        normalisers = np.einsum("ij,ij->i", alpha @ self._moves, beta)
        return self._moves * ((alpha / normalisers[:, None]).T @ beta)


class WordLabeller:
    """CRF language tagger. ``frequencies[w, k]`` is the frequency of ``lexicon[w]`` in language k."""

    def __init__(
        self, languages: Sequence[str], lexicon: pa.Array, frequencies: np.ndarray
    ):
        num_languages = len(languages)
        self.languages = list(languages)
        self._lexicon = lexicon
        # Append a row of zeros for out-of-vocabulary words.
        self._entries = np.pad(
            _normalise(frequencies.astype(np.float32)), [(0, 1), (0, 0)]
        )
        self.weights = {
            "spelling": np.zeros((num_languages, 1 << FEATURE_BITS), np.float32),
            "lexicon": np.zeros((num_languages, num_languages), np.float32),
            "transitions": np.zeros((num_languages, num_languages), np.float32),
        }

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return language probabilities with one row per word, concatenated across texts."""
        features = spelling_features(words.vocabulary)
        entries = self._look_up(words.vocabulary)
        return self._lattice(words, features, entries).marginals()

    def fit(self, texts: TokenizedTexts, labels: np.ndarray, seed: int) -> None:
        """Maximise the likelihood of code-switched sequences generated from monolingual texts."""
        if not len(texts.codes):
            return
        words, targets = _generate_code_switched(
            texts, labels, np.random.default_rng(seed)
        )
        features = [*spelling_features(words.vocabulary)]
        entries = self._look_up(words.vocabulary)
        one_hot = np.eye(len(self.languages), dtype=np.float32)[targets]
        next_indices = np.flatnonzero(arrays.run_positions(words.counts))
        observed_transitions = one_hot[next_indices - 1].T @ one_hot[next_indices]
        optimiser = Adam(self.weights, _DECAY)
        for _ in range(_ITERATIONS):
            lattice = self._lattice(words, features, entries)
            grad_tokens = (lattice.marginals() - one_hot).T / len(targets)
            grad_vocab = scatter_add_columns(
                grad_tokens, np.arange(len(targets)), words.codes, len(entries)
            )
            gradients = {
                "spelling": sum(
                    scatter_add_columns(
                        grad_vocab, word_ids, feature_ids, 1 << FEATURE_BITS
                    )
                    for feature_ids, word_ids in features
                ),
                "lexicon": (grad_vocab @ entries).T,
                "transitions": (lattice.expected_moves() - observed_transitions)
                / len(targets),
            }
            optimiser.step(gradients, _LEARNING_RATE)

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        indices = pc.index_in(vocabulary, value_set=self._lexicon.cast(vocabulary.type))
        return self._entries[indices.fill_null(-1).to_numpy()]

    def _lattice(
        self, words: TokenizedTexts, features: Features, entries: np.ndarray
    ) -> Lattice:
        scores = (entries @ self.weights["lexicon"]).T.copy()
        for feature_ids, word_ids in features:
            scores += scatter_add_columns(
                self.weights["spelling"], feature_ids, word_ids, len(entries)
            )
        emissions = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE)).T.copy()
        transitions = np.exp(_TRANSITION_SCALE * self.weights["transitions"])
        return Lattice(emissions.take(words.codes, axis=0), transitions, words.counts)


def _generate_code_switched(
    texts: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Shuffle short spans of the texts into sequences, and return them with per-word labels."""
    num_words = len(texts.codes)
    span_ids = np.cumsum(rng.random(num_words) < 1 / _RUN_WORDS)
    order = np.argsort(rng.permutation(span_ids[-1] + 1)[span_ids], kind="stable")
    lengths = np.bincount(np.arange(num_words) // _SEQUENCE_WORDS)
    sequences = TokenizedTexts(texts.vocabulary, texts.codes[order], lengths)
    return sequences, np.repeat(labels, texts.counts)[order]
