"""Weak supervision: train a classifier from the votes of noisy labelers, without ground-truth labels.

The input is a count for each combination of kind, votes and traits, so its size doesn't depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

# Priors for labeler reliability and the positive rate, and the prior strength as a pseudo-count of spans.
PRIOR_RELIABILITY = 0.9
PRIOR_POSITIVE_RATE = 0.25
PRIOR_SPANS = 20.0


class VotePatternCount(NamedTuple):
    """The span count for one combination of kind, votes (1 positive, -1 negative, 0 abstain) and traits (0 or 1)."""

    kind: int
    votes: Sequence[int]
    traits: Sequence[int]
    spans: float


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with a bias per kind and a weight per vote and trait, plus the labeler reliabilities."""

    biases: list[float]
    weights: list[float]
    reliabilities: list[float]


def fit_classifier(
    pattern_counts: Sequence[VotePatternCount],
    num_kinds: int,
    num_labelers: int,
    num_traits: int,
) -> SpanClassifier:
    """Estimate labeler reliabilities and fit the classifier to the resulting soft labels.

    Every possible vote pattern gets a pseudo-count of one per kind, so that the classifier also handles unseen kinds.
    """
    vote_patterns = list(product((-1, 0, 1), repeat=num_labelers))
    rows = [
        *pattern_counts,
        *(
            VotePatternCount(kind, votes, [0] * num_traits, 1.0)
            for kind in range(num_kinds)
            for votes in vote_patterns
        ),
    ]
    kind, votes, traits, span_counts = map(np.array, zip(*rows, strict=True))
    reliabilities = estimate_reliabilities(
        votes[: len(pattern_counts)], span_counts[: len(pattern_counts)]
    )
    features = np.hstack([np.eye(num_kinds)[kind], votes, traits])
    weights = _fit_logistic_regression(
        features, _compute_soft_labels(votes, reliabilities), span_counts
    ).tolist()
    return SpanClassifier(
        weights[:num_kinds], weights[num_kinds:], reliabilities.tolist()
    )


def estimate_reliabilities(
    votes: np.ndarray, span_counts: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    Only spans with at least two votes are informative. A single vote would just reflect the prior positive rate.
    """
    span_counts = span_counts * (np.count_nonzero(votes, axis=1) >= 2)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(num_iterations):
        positive_probs = _compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = span_counts @ (
            positive_probs * (votes > 0) + (1 - positive_probs) * (votes < 0)
        )
        reliabilities = (expected_correct + PRIOR_SPANS * PRIOR_RELIABILITY) / (
            span_counts @ (votes != 0) + PRIOR_SPANS
        )
    return reliabilities


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(
        np.log(PRIOR_POSITIVE_RATE / (1 - PRIOR_POSITIVE_RATE))
        + votes @ np.log(reliabilities / (1 - reliabilities))
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Minimise the weighted, L2-regularised cross-entropy with Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights
