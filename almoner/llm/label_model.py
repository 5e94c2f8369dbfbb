"""Weak supervision from noisy votes, without ground-truth labels (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on aggregated input: each distinct vote or feature vector appears once, with the number
of candidates that have it. These counts are sufficient statistics for the likelihoods.
"""

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20

# Clip accuracies above chance to prevent label switching, and below 1 so that no labeler is treated as perfect.
ACCURACY_RANGE = (0.55, 0.98)

RIDGE = 0.05

_TOLERANCE = 1e-7


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation, ignoring abstentions. Votes are 1, -1 or 0 (abstain)."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    vote_counts = counts @ np.abs(votes)
    while True:
        posteriors = compute_posteriors(votes, accuracies)
        correct_counts = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = np.clip(
            (correct_counts + PRIOR_VOTES * PRIOR_ACCURACY)
            / (vote_counts + PRIOR_VOTES),
            *ACCURACY_RANGE
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each vote vector, assuming a uniform class prior."""
    return _logistic(votes @ np.log(accuracies / (1 - accuracies)))


def fit_classifier(
    features: np.ndarray, posteriors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the most likely labels, weighting samples by confidence, and return its weights."""
    labels = np.sign(posteriors - 0.5)
    sample_weights = counts * np.abs(2 * posteriors - 1)

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -labels * (features @ weights))
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        error_prob = _logistic(-labels * (features @ weights))
        hessian = features.T * (
            sample_weights * error_prob * (1 - error_prob)
        ) @ features + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * labels * error_prob) - RIDGE * weights,
        )
        while np.abs(step).max() >= _TOLERANCE and loss(weights + step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights += step


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
