"""Executor-side scaled forward-backward algorithm (Rabiner, 1989), batched over many texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyfit.llm.blocks import counts_to_offsets, concat_ranges


class Posteriors(NamedTuple):
    """Posterior state probabilities per packed row, and expected start and transition counts."""

    states: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray


class PackedSequences:
    """Sequences packed by time step, longest first, so each step needs one matrix product."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._alive = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1][1:]
        offsets = counts_to_offsets(self._alive)
        self._steps = list(pairwise(offsets.tolist()))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._rows = offsets[
            concat_ranges(np.zeros_like(lengths), lengths)
        ] + np.repeat(ranks, lengths)

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from sequence-major to time-major order."""
        packed = np.empty_like(values)
        packed[self._rows] = values
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore packed values to sequence-major order."""
        return packed[self._rows]

    def forward(
        self, emissions: np.ndarray, start_probs: np.ndarray, trans_probs: np.ndarray
    ) -> np.ndarray:
        """Convert packed emissions to forward probabilities in place and return the scale factors.

        Each row is normalized to sum to 1, which prevents underflow at any sequence length. The
        product of a sequence's scale factors is its exact likelihood.
        """
        scales = np.empty((len(emissions), 1), emissions.dtype)
        ones = np.ones((len(start_probs), 1), emissions.dtype)
        prior = start_probs[None]
        for start, end in self._steps:
            alpha = emissions[start:end]
            alpha *= prior[: end - start]
            alpha /= alpha.dot(ones, out=scales[start:end])
            prior = alpha.dot(trans_probs)
        return scales[:, 0]

    def posteriors(
        self,
        emissions: np.ndarray,
        start_probs: np.ndarray,
        trans_probs: np.ndarray,
        weights: np.ndarray | float = 1.0,
    ) -> Posteriors:
        """Run forward-backward, overwriting ``emissions``. Packed ``weights`` scale all results."""
        alpha = emissions.copy()
        backward = np.divide(
            emissions,
            self.forward(alpha, start_probs, trans_probs)[:, None],
            out=emissions,
        )
        trans_probs_t = np.ascontiguousarray(trans_probs.T)
        for (start, end), (prev_start, _) in pairwise(reversed(self._steps)):
            backward[prev_start : prev_start + end - start] *= backward[start:end].dot(
                trans_probs_t
            )
        backward *= np.reshape(weights, (-1, 1)).astype(backward.dtype)

        batch_size = self._alive[0]
        prev_rows = np.arange(batch_size, len(backward)) - np.repeat(
            self._alive[:-1], self._alive[1:]
        )
        alpha = alpha.take(prev_rows, axis=0)
        trans_counts = alpha.T @ backward[batch_size:] * trans_probs
        backward[batch_size:] *= alpha @ trans_probs
        backward[:batch_size] *= start_probs
        return Posteriors(backward, backward[:batch_size].sum(axis=0), trans_counts)
