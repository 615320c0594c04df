"""Train a classifier from noisy labeling functions, without ground-truth labels.

The label model follows Ratner et al., "Data Programming" (2016): each labeling function has an
unknown accuracy, which expectation-maximisation estimates from the agreement between functions.
The resulting soft labels train a logistic regression, which may use features beyond the votes.

Spark aggregates the candidates to one count per distinct pattern of votes and features, and only
those counts are collected for fitting. The number of patterns is bounded by the number of labeling
functions and features, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, exp, lit

# Prior on each labeling function's accuracy: its mean, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20
ACCURACY_RANGE = (0.6, 0.99)
# Soft label for candidates with no positive vote.
UNSUPPORTED_LABEL = 0.02
EM_STEPS, NEWTON_STEPS, RIDGE = 100, 30, 0.1


@dataclass(frozen=True)
class WeakClassifier:
    """Estimated ``accuracy`` per labeling function, and the positive-class ``probability``."""

    accuracy: Mapping[str, float]
    probability: Column


def fit_classifier(
    candidates: DataFrame, vote_cols: Sequence[str], features: Sequence[Column]
) -> WeakClassifier:
    """Fit on all rows. ``vote_cols`` hold 1, -1 or 0 (abstain); ``features`` are boolean."""
    flags = [coalesce(feature.cast("int"), lit(0)) for feature in features]
    pattern_counts = sorted(
        candidates.groupBy(array(*vote_cols, *flags)).count().collect()
    )
    num_cols = len(vote_cols) + len(flags)
    patterns = np.array([pattern for pattern, _ in pattern_counts], float).reshape(
        -1, num_cols
    )
    counts = np.array([count for _, count in pattern_counts], float)

    votes = patterns[:, : len(vote_cols)]
    accuracy = _estimate_accuracy(votes, counts)
    has_positive_vote = (votes > 0).any(axis=1)
    labels = np.where(has_positive_vote, _posterior(votes, accuracy), UNSUPPORTED_LABEL)
    weights = _fit_logistic(
        np.column_stack([patterns, ~has_positive_vote]), labels, counts
    )

    no_positive_vote = (array_max(array(*vote_cols)) < 1).cast("int")
    inputs = [*map(col, vote_cols), *flags, no_positive_vote]
    log_odds = sum(value * float(weight) for value, weight in zip(inputs, weights))
    return WeakClassifier(
        dict(zip(vote_cols, accuracy.tolist())), 1 / (1 + exp(-log_odds))
    )


def _estimate_accuracy(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate accuracies by EM, ignoring single-vote patterns, which carry no agreement signal."""
    counts = counts * ((votes != 0).sum(axis=1) > 1)
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_STEPS):
        positive_prob = _posterior(votes, accuracy)[:, None]
        correct_votes = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        smoothed = (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracy = smoothed.clip(*ACCURACY_RANGE)
    return accuracy


def _posterior(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(accuracy / (1 - accuracy)))


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method.

    Counts are log-scaled so that frequent patterns do not dominate rare ones.
    """
    sample_weights = 1 + np.log(counts)
    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (sample_weights * (probs - labels)) + RIDGE * weights
        hessian = (inputs.T * (sample_weights * probs * (1 - probs))) @ inputs
        weights -= np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
