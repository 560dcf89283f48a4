"""Deficit round-robin scheduling of token queues, resumable at any stream position.

Based on Shreedhar and Varghese, "Efficient fair queuing using deficit round-robin" (1996). Each
round visits the queues in order. A visit adds the queue's quantum to its deficit counter and emits
as many whole tokens as the counter allows, carrying the fraction over to the next round. Empty
queues are skipped, so their share is redistributed proportionally.

A queue has therefore emitted floor(rounds * quantum) tokens, and the remainder is its deficit. Any
task can compute the deficits at any stream position and resume exactly as a sequential run would.
"""

from collections.abc import Sequence

import numpy as np

# Quanta and deficits are fixed-point, in units of 2**-QUANTUM_BITS tokens, to avoid rounding drift.
QUANTUM_BITS = 16


class WeightedRoundRobin:
    """Schedule that interleaves queues of known length into a single stream by weight."""

    def __init__(self, lengths: Sequence[int], weights: Sequence[float]):
        self.lengths = np.array(lengths, np.int64)
        # The highest-weight queue emits one token per round, the finest possible interleaving.
        scaled = np.rint(
            np.array(weights, float) / (max(weights) or 1) * (1 << QUANTUM_BITS)
        )
        self.quanta = np.maximum(scaled.astype(np.int64), 1)
        self._last_visits = -(-(self.lengths << QUANTUM_BITS) // self.quanta)
        self._corners = np.unique(np.append(self._last_visits, 0))
        self._reached = self._given(self._corners).sum(axis=1)

    def place_of(self, queue: int, token_index: int) -> int:
        """Map a token's index in its queue to its position in the stream. Both are zero-based."""
        round_number = -(
            -((token_index + 1) << QUANTUM_BITS) // int(self.quanta[queue])
        )
        before, after = self._given(np.array([round_number - 1, round_number]))
        return int(after[:queue].sum() + before[queue:].sum())

    def served(self, positions: np.ndarray) -> np.ndarray:
        """Return one row per stream position, counting the tokens each queue emitted before it."""
        positions = np.minimum(positions, self.lengths.sum())
        rounds = self._visits_within(positions)
        emitted = self._given(rounds)
        pending = self._given(rounds + 1) - emitted
        remaining = positions - emitted.sum(axis=1)
        return emitted + pending * (np.cumsum(pending, axis=1) <= remaining[:, None])

    def _given(self, rounds: np.ndarray) -> np.ndarray:
        return (
            np.minimum(rounds[:, None], self._last_visits) * self.quanta >> QUANTUM_BITS
        )

    def _visits_within(self, positions: np.ndarray) -> np.ndarray:
        """Binary search for the number of complete rounds that fit before each stream position."""
        # Apart from the deficits, the stream grows linearly until the next queue is exhausted.
        breakpoints = self._corners
        totals = self._reached
        margin = len(self.lengths) + 1
        low = np.interp(positions - margin, totals, breakpoints).astype(np.int64)
        high = np.interp(positions + margin, totals, breakpoints).astype(np.int64) + 1
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self._given(middle).sum(axis=1) <= positions
            low = np.where(fits, middle, low)
            high = np.where(fits, high, middle - 1)
        return low
