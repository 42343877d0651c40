"""A binary linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.15
_PRIOR_VARIANCE = 10.0


class LinearChainCRF(NamedTuple):
    """A CRF that scores `features @ weights` for each true label and `transitions[prev, next]` for each adjacent pair.

    `positions` holds each item's index within its sequence, so a zero starts a new sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence. With two labels, only their score difference is tracked."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        margins = (features @ self.weights).tolist()
        has_prev = [*(positions > 0).tolist(), False]
        for i in range(1, len(margins)):
            if has_prev[i]:
                prev_margin = margins[i - 1]
                margins[i] += max(prev_margin + stay_true, to_true) - max(
                    prev_margin + to_false, stay_false
                )
        transition_margins = (to_false - stay_false, stay_true - to_true)
        labels = [False] * len(margins)
        for i in reversed(range(len(margins))):
            labels[i] = (
                margins[i]
                + (transition_margins[labels[i + 1]] if has_prev[i + 1] else 0)
                >= 0
            )
        return np.array(labels, bool)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, positions: np.ndarray
) -> LinearChainCRF:
    """Maximize the conditional likelihood under a Gaussian prior with Adam. Runtime grows with the longest sequence.

    Both self-transitions share one weight. Otherwise the transitions could act as a bias term, and short sequences,
    which have few transitions, would be scored differently from long ones.
    """
    indices_by_position = [
        np.flatnonzero(positions == pos)
        for pos in range(1, positions.max(initial=0) + 1)
    ]
    non_start_indices = np.flatnonzero(positions > 0)
    observed = np.append(
        labels @ features,
        (labels[non_start_indices - 1] == labels[non_start_indices]).sum(),
    )
    params, first_moment, second_moment = np.zeros((3, len(observed)))

    def build_model() -> LinearChainCRF:
        return LinearChainCRF(params[:-1], params[-1] * np.eye(2))

    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            observed
            - _compute_expected_counts(
                build_model(), features, indices_by_position, non_start_indices
            )
            - params / _PRIOR_VARIANCE
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        params += (
            lr
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
    return build_model()


def _compute_expected_counts(
    model: LinearChainCRF,
    features: np.ndarray,
    indices_by_position: list[np.ndarray],
    non_start_indices: np.ndarray,
) -> np.ndarray:
    """Compute expected feature and self-transition counts with the forward-backward algorithm on log odds."""

    def compute_message(logits: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(logits + scores[1, 1], scores[0, 1]) - np.logaddexp(
            logits + scores[1, 0], scores[0, 0]
        )

    emissions = features @ model.weights
    forward = emissions.copy()
    backward = emissions.copy()
    for indices in indices_by_position:
        forward[indices] += compute_message(forward[indices - 1], model.transitions)
    for indices in reversed(indices_by_position):
        backward[indices - 1] += compute_message(backward[indices], model.transitions.T)
    marginals = (1 + np.tanh((forward + backward - emissions) / 2)) / 2
    left = forward[non_start_indices - 1]
    right = backward[non_start_indices]
    pair_scores = np.stack(
        [np.zeros(len(non_start_indices)), right, left, left + right]
    ) + model.transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    return np.append(
        marginals @ features,
        ((pair_scores[0] + pair_scores[3]) / pair_scores.sum(axis=0)).sum(),
    )
