"""Weak supervision: combine noisy votes without ground truth and train a classifier on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from themeloom.llm.ragged import Ragged

# Prior strength: a fixed pseudo-count plus a fraction of the observed candidates. Without the
# prior, the two latent classes could converge to an unrelated split of a large corpus.
PRIOR_CANDIDATES = 50
PRIOR_SHARE = 0.25
MAX_ITERATIONS = 300
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene reliability model for labeling functions that cast a fixed vote or abstain.

    Attributes:
        share: class prior, the fraction of candidates that are positive.
        on_true, on_false: each labeling function's vote rate on positive and negative candidates.
    """

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability per row of `votes` (1 = voted, 0 = abstained)."""
        vote_log_ratio = np.log(self.on_true / self.on_false)
        abstain_log_ratio = np.log((1 - self.on_true) / (1 - self.on_false))
        prior_log_odds = np.log(self.share / (1 - self.share))
        return sigmoid(
            prior_log_odds + votes @ vote_log_ratio + (1 - votes) @ abstain_log_ratio
        )

    def refitted(
        self, votes: np.ndarray, counts: np.ndarray, prior_share: float = PRIOR_SHARE
    ) -> LabelModel:
        """Fit a new model to distinct vote patterns and their counts by expectation-maximization.

        This model serves as both the initial estimate and the prior.
        """
        pseudo_count = (PRIOR_CANDIDATES + prior_share * counts.sum()) / 2
        model = self
        for _ in range(MAX_ITERATIONS):
            positives = counts * model.posterior(votes)
            negatives = counts - positives
            previous = model
            model = LabelModel(
                (positives.sum() + 2 * pseudo_count * self.share)
                / (counts.sum() + 2 * pseudo_count),
                (positives @ votes + pseudo_count * self.on_true)
                / (positives.sum() + pseudo_count),
                (negatives @ votes + pseudo_count * self.on_false)
                / (negatives.sum() + pseudo_count),
            )
            if np.abs(model.on_true - previous.on_true).max() < TOLERANCE:
                break
        return model


def fit_logistic(
    features: Ragged, targets: np.ndarray, n_features: int, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit logistic regression weights on sets of feature ids and soft labels using AdaGrad."""
    feature_ids, columns = np.unique(features.values, return_inverse=True)
    weights = np.zeros(len(feature_ids))
    grad_sq_sum = np.full(len(feature_ids), 1e-8)
    for _ in range(MAX_ITERATIONS):
        errors = sigmoid(features.totals(weights[columns])) - targets
        gradient = (
            np.bincount(columns, features.per_value(errors)) + l2_penalty * weights
        )
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    dense_weights = np.zeros(n_features, np.float32)
    dense_weights[feature_ids] = weights
    return dense_weights
