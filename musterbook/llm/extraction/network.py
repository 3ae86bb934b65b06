"""A bidirectional LSTM that classifies blocks as main text or boilerplate.

A page's blocks are processed in both directions, so each block is classified in the context of
the whole page (Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling
Model", 2020). Arrays with a leading axis of size two hold one entry per direction.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from musterbook.llm.extraction.features import (
    NUM_DENSE_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    PageBatch,
)
from musterbook.llm.sequences import Adam, BidirectionalLayout, scatter_add_columns

PATH_WIDTH, WORD_WIDTH, STATE_WIDTH = 12, 4, 24

_LEARNING_RATE, _DECAY = 0.02, 0.02
# A high word dropout rate trains the model to fall back on layout features for unseen languages.
_WORD_DROPOUT = 0.5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[..., i * STATE_WIDTH : (i + 1) * STATE_WIDTH] for i in range(4)]


class _ForwardPass:
    """A forward pass over one batch that caches the activations needed for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], batch: PageBatch, word_mask: np.ndarray
    ):
        self._weights, self._batch = weights, batch
        self._steps = BidirectionalLayout(batch.lengths)
        num_blocks = len(batch.measures)
        dtype = weights["input"].dtype
        self._word_scale = (word_mask / np.maximum(batch.word_counts, 1)).astype(dtype)
        path_embeddings = scatter_add_columns(
            weights["paths"], *batch.bags["paths"], num_blocks
        )
        word_embeddings = (
            scatter_add_columns(weights["words"], *batch.bags["words"], num_blocks)
            * self._word_scale
        )
        inputs = np.hstack(
            [
                path_embeddings.T,
                word_embeddings.T,
                batch.measures,
                np.ones((num_blocks, 1), dtype),
            ]
        )
        self._inputs = self._steps.pack(inputs, inputs)
        self._gates = self._inputs @ weights["input"]
        shape = (4, 2, num_blocks, STATE_WIDTH)
        states, self._squashed, self._old_states, self._old_cells = np.zeros(
            shape, dtype
        )

        state = cell = np.zeros((2, len(batch.lengths), STATE_WIDTH), dtype)
        for step in self._steps.slices:
            gates = self._gates[:, step]
            num_active = step.stop - step.start
            state = state[:, :num_active]
            cell = cell[:, :num_active]
            self._old_states[:, step], self._old_cells[:, step] = state, cell
            gates += state @ weights["state"]
            gates[..., :-STATE_WIDTH] = _sigmoid(gates[..., :-STATE_WIDTH])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell + input_gate * np.tanh(candidate, out=candidate)
            self._squashed[:, step] = np.tanh(cell)
            states[:, step] = state = output_gate * self._squashed[:, step]

        self._outputs = np.hstack([*self._steps.unpack(states), inputs[:, -1:]])
        self.probabilities = _sigmoid(self._outputs @ weights["output"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time.

        Blocks with a NaN label are masked out of the loss but still provide context.
        """
        weights = self._weights
        dtype = self.probabilities.dtype
        grad_logits = np.nan_to_num(self.probabilities - labels).astype(dtype) / len(
            labels
        )
        grad_states = self._steps.pack(
            *np.hsplit(np.outer(grad_logits, weights["output"][:-1]), 2)
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        cell_derivative = output_gate * (1 - self._squashed**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            self._old_cells * forget_gate * (1 - forget_gate),
            self._squashed * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        grad_gates = np.concatenate(gate_derivatives, axis=2)
        grad_state_next = grad_cell_next = grad_states[:, :0]
        for step in reversed(self._steps.slices):
            grad_state = grad_states[:, step]
            num_active_next = grad_state_next.shape[1]
            grad_state[:, :num_active_next] += grad_state_next
            grad_cell = grad_state * cell_derivative[:, step]
            grad_cell[:, :num_active_next] += grad_cell_next
            grad_gates[:, step] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_state_next = grad_gates[:, step] @ weights["state"].mT
            grad_cell_next = grad_cell * forget_gate[:, step]

        grad_inputs = np.add(*self._steps.unpack(grad_gates @ weights["input"].mT)).T
        grad_words = (
            grad_inputs[PATH_WIDTH : PATH_WIDTH + WORD_WIDTH] * self._word_scale
        )
        bags = self._batch.bags
        return {
            "paths": scatter_add_columns(
                grad_inputs[:PATH_WIDTH], *bags["paths"][::-1], PATH_BUCKETS
            ),
            "words": scatter_add_columns(
                grad_words, *bags["words"][::-1], WORD_BUCKETS
            ),
            "input": self._inputs.mT @ grad_gates,
            "state": self._old_states.mT @ grad_gates,
            "output": grad_logits @ self._outputs,
        }


class BlockLabeller:
    """BiLSTM block classifier. Embeddings start at zero, so unseen tokens have no effect."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        input_size = PATH_WIDTH + WORD_WIDTH + NUM_DENSE_FEATURES + 1
        weights = {
            "paths": np.zeros((PATH_WIDTH, PATH_BUCKETS)),
            "words": np.zeros((WORD_WIDTH, WORD_BUCKETS)),
            "input": self._random.normal(0, 0.3, (2, input_size, 4 * STATE_WIDTH)),
            "state": self._random.normal(0, 0.15, (2, STATE_WIDTH, 4 * STATE_WIDTH)),
            "output": self._random.normal(0, 0.3, 2 * STATE_WIDTH + 1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def run(self, batch: PageBatch, word_dropout: float = 0.0) -> _ForwardPass:
        """Run a forward pass; the result's ``probabilities`` score each block as main text."""
        return _ForwardPass(
            self.weights,
            batch,
            self._random.random(len(batch.measures)) >= word_dropout,
        )

    def fit(self, batches: Sequence[tuple[PageBatch, np.ndarray]], epochs: int) -> None:
        """Train on batches with one label per block, decaying the learning rate to zero."""
        optimiser = Adam(self.weights, _DECAY)
        batch_order = np.concatenate(
            [self._random.permutation(len(batches)) for _ in range(epochs)]
        )
        for step, batch_index in enumerate(batch_order):
            batch, labels = batches[batch_index]
            gradients = self.run(batch, _WORD_DROPOUT).gradients(labels)
            optimiser.step(
                gradients, _LEARNING_RATE * min(1, 2 - 2 * step / len(batch_order))
            )
