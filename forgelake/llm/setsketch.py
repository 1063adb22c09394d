"""SetSketch (Ertl, 2021): mergeable, locality-sensitive sketches of sets.

Each element generates an exponentially distributed value per register. A register stores the minimum, quantized on
a logarithmic scale with a base just above 1. The fraction of matching registers approximates the Jaccard
similarity of two sets, and the sketch of their union is the element-wise maximum of the registers.
"""

from __future__ import annotations

import numpy as np

from forgelake.llm.arrays import GOLDEN_GAMMA, lengths_to_row_indices, mix64

# With these parameters, 16 bits per register are enough for sets of any cardinality.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = (1 << 16) - 1

_GRID = np.linspace(0, 1, 41)


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one sketch per row of a ragged array of 64-bit elements. Empty rows produce all-zero registers.

    Each element's values are sampled in ascending order with exponential spacings and assigned to random registers.
    Sampling stops once the element cannot lower any of its set's minima, which for large sets is after one draw.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    rows = lengths_to_row_indices(np.diff(offsets))
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64)
        bits = mix64(elements[:, None] + draws * np.uint64(GOLDEN_GAMMA))
        spacings = -np.log(((bits >> 24) + 0.5) / (1 << 40)) / (RATE * num_registers)
        values = last_values[:, None] + np.cumsum(spacings, axis=1)
        register_indices = ((bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (rows[:, None] * num_registers + register_indices).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[:, -1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[active, -1]
        num_draws = num_draws + len(draws)
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint16)


def union_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs, given the set cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)[:, None]
        self._smaller = np.count_nonzero(first < second, axis=1)[:, None]
        self._equal = first.shape[1] - self._greater - self._smaller
        self._first_share = (first_sizes / (first_sizes + second_sizes))[:, None]
        self._ceiling = (
            np.minimum(first_sizes, second_sizes)
            / np.maximum(first_sizes, second_sizes)
        )[:, None]

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood Jaccard similarity, in steps of 1/40 of its size-based upper bound."""
        return (
            self._ceiling[:, 0]
            * _GRID[self._log_likelihood(self._ceiling * _GRID).argmax(axis=1)]
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Flag pairs that may reach ``threshold``, using a likelihood-ratio test with cutoff ``miss_rate``."""
        estimates = self.estimate()[:, None]
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(np.maximum(estimates, threshold), self._ceiling)
        )
        is_plausible = threshold_log_likelihood - self._log_likelihood(
            estimates
        ) >= np.log(miss_rate)
        return (is_plausible & (self._ceiling >= threshold))[:, 0]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def compute_p_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -(share - other_share * similarity) * (BASE - 1) / BASE
            ) / np.log(BASE)

        p_greater = compute_p_greater(self._first_share, 1 - self._first_share)
        p_smaller = compute_p_greater(1 - self._first_share, self._first_share)
        outcomes = (
            (self._greater, p_greater),
            (self._smaller, p_smaller),
            (self._equal, 1 - p_greater - p_smaller),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )
