"""Train a label model and a classifier from labeler votes, without ground-truth labels.

Both steps use counts of distinct vote patterns, so the input size is bounded by the number of labelers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadledger.llm.arrays import sigmoid

_EM_STEPS = 200
_NEWTON_STEPS = 60
# Prior labeler accuracy and its weight as a pseudo-count. The prior also determines which class is the positive one.
_ASSUMED_ACCURACY = 0.9
_ASSUMED_CANDIDATES = 20
_MIN_CLASS_PRIOR = 0.2
_RIDGE_PENALTY = 0.3


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it does not abstain, and the positive class prior of each candidate group."""

    accuracies: np.ndarray
    positive_shares: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the log-odds weight of each labeler, followed by the prior log-odds of each group."""
        probabilities = np.concatenate(self)
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is positive, assuming independent labeler errors."""
        return sigmoid(np.hstack([votes, groups]) @ self.weights())


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a Dawid-Skene label model by expectation-maximisation.

    Each row is a pattern of ``votes`` (1, -1 or 0) in one of the one-hot ``groups``, observed ``counts`` times.
    """
    model = LabelModel(
        np.full(votes.shape[1], _ASSUMED_ACCURACY), np.full(groups.shape[1], 0.5)
    )
    for _ in range(_EM_STEPS):
        positives = counts * model.posterior(votes, groups)
        correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = (correct + _ASSUMED_ACCURACY * _ASSUMED_CANDIDATES) / (
            counts @ (votes != 0) + _ASSUMED_CANDIDATES
        )
        class_priors = (positives @ groups + _ASSUMED_CANDIDATES / 2) / (
            counts @ groups + _ASSUMED_CANDIDATES
        )
        model = LabelModel(
            accuracies, class_priors.clip(_MIN_CLASS_PRIOR, 1 - _MIN_CLASS_PRIOR)
        )
    return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft ``targets`` by damped Newton steps, regularising weights towards ``start``."""
    weights = start.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * (
            weights - start
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights
