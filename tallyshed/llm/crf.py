"""A linear-chain conditional random field, vectorized over batches of sequences.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from dataclasses import dataclass

import numpy as np

from tallyshed.llm.batches import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.15
_DECAY = 0.02


@dataclass(frozen=True)
class SparseFeatures:
    """The active features of `count` items, as parallel arrays of item and feature indices."""

    items: np.ndarray
    numbers: np.ndarray
    count: int


class LinearChainCRF:
    """A CRF with per-label feature weights and label-to-label transition weights."""

    def __init__(self, labels: int, num_features: int):
        self.weights = np.zeros((labels, num_features), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def potentials(self, features: SparseFeatures) -> np.ndarray:
        """Return each item's unary potentials, scaled so that the best label has potential 1."""
        active_weights = (weights[features.numbers] for weights in self.weights)
        scores = np.stack(
            [
                np.bincount(features.items, weights, features.count)
                for weights in active_weights
            ],
            1,
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)

    def marginals(
        self,
        potentials: np.ndarray,
        items: np.ndarray,
        lengths: np.ndarray,
        pairs: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm over concatenated sequences of items.

        Returns the marginal probability of each label at each position and, if `pairs` is set, the
        expected count of each transition.
        """
        # Use a time-major layout so that step t of all sequences is one slice. Sequences are sorted
        # longest first, so those still active always form a prefix of the previous step.
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = concat_ranges(np.zeros_like(lengths), lengths)
        step_offsets = lengths_to_offsets(np.bincount(steps))
        packed_indices = step_offsets[steps] + np.repeat(rank, lengths)
        packed_items = np.empty_like(items)
        packed_items[packed_indices] = items
        unary = potentials.take(packed_items, axis=0)
        offsets = step_offsets.tolist()

        pairwise = np.exp(self.transitions)
        sum_matrix = np.ones_like(pairwise)
        forward = unary.copy()
        backward = np.ones_like(unary)
        expected_counts = np.zeros_like(pairwise)
        spans = list(zip(offsets, offsets[1:], offsets[2:]))
        for prev_start, start, end in spans:
            current = forward[start:end]
            current *= forward[prev_start : prev_start + end - start].dot(pairwise)
            current /= current.dot(sum_matrix)
        for prev_start, start, end in reversed(spans):
            prev_step = slice(prev_start, prev_start + end - start)
            weighted_backward = unary[start:end] * backward[start:end]
            message = weighted_backward.dot(pairwise.T)
            np.divide(message, message.dot(sum_matrix), out=backward[prev_step])
            if pairs:
                expected_counts += (
                    forward[prev_step] / (forward[prev_step] * message).dot(sum_matrix)
                ).T.dot(weighted_backward)
        forward *= backward
        forward /= forward.dot(sum_matrix)
        return forward.take(packed_indices, axis=0), expected_counts * pairwise


class CRFTrainer:
    """Maximizes the conditional likelihood of a CRF with mini-batch AdaGrad."""

    def __init__(self, crf: LinearChainCRF):
        self._chain = crf
        self._weight_squares = np.ones_like(crf.weights)
        self._transition_squares = np.ones_like(crf.transitions)

    def step(
        self, features: SparseFeatures, labels: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one gradient update from a batch of concatenated, labeled sequences."""
        crf = self._chain
        potentials = crf.potentials(features)
        items = np.arange(len(labels))
        marginals, expected_counts = crf.marginals(
            potentials, items, lengths, pairs=True
        )
        errors = np.eye(len(expected_counts), dtype=np.float32)[labels] - marginals

        active_features, inverse_indices = np.unique(
            features.numbers, return_inverse=True
        )
        gradient = np.stack(
            [np.bincount(inverse_indices, error[features.items]) for error in errors.T]
        )
        gradient -= _DECAY * crf.weights[:, active_features]
        self._weight_squares[:, active_features] += gradient**2
        learning_rates = _LEARNING_RATE / np.sqrt(
            self._weight_squares[:, active_features]
        )
        crf.weights[:, active_features] += learning_rates * gradient

        next_positions = concat_ranges(
            lengths_to_offsets(lengths)[:-1] + 1, lengths - 1
        )
        gradient = -expected_counts
        np.add.at(gradient, (labels[next_positions - 1], labels[next_positions]), 1)
        self._transition_squares += gradient**2
        crf.transitions += gradient / np.sqrt(self._transition_squares)
