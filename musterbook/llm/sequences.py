"""Shared utilities for sequence models: a packed sequence layout and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from musterbook.llm.arrays import offsets, run_positions


class BidirectionalLayout:
    """Time-major packed layout for variable-length sequences, with one array slice per time step.

    Each slice is ordered by descending sequence length, so the sequences still active at the next
    step form a prefix and no padding is needed. Direction 0 is forward and direction 1 is backward.
    """

    def __init__(self, lengths: np.ndarray):
        rank = np.repeat(np.argsort(np.argsort(-lengths, kind="stable")), lengths)
        step = run_positions(lengths)
        starts = offsets(np.bincount(step))
        self.slices = [
            slice(*bounds) for bounds in zip(starts[:-1].tolist(), starts[1:].tolist())
        ]
        self._places = (
            starts[step] + rank,
            starts[np.repeat(lengths, lengths) - 1 - step] + rank,
        )

    def pack(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Reorder each direction's rows from sequence-major to time-major order and stack them."""
        packed = np.empty((2, *forward.shape), forward.dtype)
        packed[0, self._places[0]], packed[1, self._places[1]] = forward, backward
        return packed

    def unpack(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inverse of :meth:`pack`."""
        return packed[0].take(self._places[0], axis=0), packed[1].take(
            self._places[1], axis=0
        )


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray], weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            weights = self._weights[name]
            exp_avg = self._mean[name]
            exp_avg_sq = self._square[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            weights *= 1 - learning_rate * self._decay
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-5)


def scatter_add_columns(
    table: np.ndarray,
    src_indices: np.ndarray,
    dst_indices: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Add column ``src_indices[i]`` of ``table`` to column ``dst_indices[i]`` of the result.

    The result has ``num_columns`` columns. Swapping ``src_indices`` and ``dst_indices``
    backpropagates a gradient to the table.
    """
    sums = [
        np.bincount(dst_indices, row.take(src_indices), num_columns) for row in table
    ]
    return np.array(sums, table.dtype).reshape(len(table), num_columns)
