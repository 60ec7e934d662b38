"""Gaussian mixtures, fitted by expectation-maximisation (EM).

Each iteration is one pass over the points, in which each task aggregates sufficient statistics per
component. Multiple mixtures are fitted in the same pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from themeloom.clustering.seeding import Draw, spread_out
from themeloom.vectors.geometry import pairwise_sq_distances
from themeloom.vectors.points import Points

# Number of points sampled per component when choosing well-separated initial means.
CANDIDATES_PER_COMPONENT = 16


@dataclass(frozen=True, eq=False)
class Mixture(ABC):
    """A Gaussian mixture's weights, means and covariances; `floor` is the minimum variance."""

    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    floor: float

    @classmethod
    def around(cls, means: np.ndarray, variance: float, floor: float) -> Mixture:
        """Create a mixture of equally weighted spherical components with the given means."""
        n_components, n_features = means.shape
        identity = cls._unit_covariance(n_features)
        covariances = np.broadcast_to(
            max(variance, floor) * identity, (n_components, *identity.shape)
        )
        return cls(
            np.full(n_components, 1 / max(n_components, 1)), means, covariances, floor
        )

    @classmethod
    def spread_over(
        cls, candidates: np.ndarray, init_config: Draw, floor: float
    ) -> Mixture:
        """Initialize a mixture with means selected from the candidate points by k-means++."""
        if len(candidates) == 0:
            return cls.around(candidates, floor, floor)
        distances = pairwise_sq_distances(candidates @ candidates.T)
        selected = spread_out(
            lambda indices: distances[indices], np.ones(len(candidates)), init_config
        )
        selected = np.resize(selected, init_config.n_clusters)
        variance = distances[selected].min(axis=0).mean() / max(candidates.shape[1], 1)
        return cls.around(candidates[selected], variance, floor)

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return membership probabilities (n_components, n_points) and each point's log density."""
        with np.errstate(divide="ignore"):
            log_joint = np.log(self.shares)[:, None] + self._log_densities(points)
        max_log_joint = log_joint.max(axis=0)
        scaled = np.exp(log_joint - max_log_joint)
        total = scaled.sum(axis=0)
        return scaled / total, max_log_joint + np.log(total)

    def statistics(self, points: np.ndarray) -> np.ndarray:
        """Compute one row of sufficient statistics per component, additive across tasks (E-step).

        The columns are the number of points assigned to the component, their total log density,
        the sum of its membership probabilities, and the first and second moments about its mean.
        """
        probabilities, log_density = self.memberships(points)
        labels = probabilities.argmax(axis=0)
        n_components = len(self.shares)
        return np.column_stack(
            [
                np.bincount(labels, minlength=n_components),
                np.bincount(labels, log_density, minlength=n_components),
                probabilities.sum(axis=1),
                *self._moments(points, probabilities),
            ]
        )

    def refitted(self, statistics: np.ndarray) -> Mixture:
        """Return the M-step update. Zero-weight components keep their mean and covariance."""
        weights = statistics[:, 2]
        moments = statistics[:, 3:]
        means = self.means.copy()
        covariances = self.covariances.copy()
        for component in np.flatnonzero(weights > 0):
            mean_shift, second_moment = np.split(
                moments[component] / weights[component], [means.shape[1]]
            )
            means[component] += mean_shift
            covariances[component] = self._covariance(mean_shift, second_moment)
        return replace(
            self, shares=weights / weights.sum(), means=means, covariances=covariances
        )

    @staticmethod
    @abstractmethod
    def _unit_covariance(n_features: int) -> np.ndarray: ...

    @abstractmethod
    def _log_densities(self, points: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def _moments(
        self, points: np.ndarray, probabilities: np.ndarray
    ) -> list[np.ndarray]: ...

    @abstractmethod
    def _covariance(
        self, mean_shift: np.ndarray, second_moment: np.ndarray
    ) -> np.ndarray: ...


class FullMixture(Mixture):
    """A mixture with full covariance matrices; `floor` is added to their diagonals."""

    @property
    def n_parameters(self) -> int:
        """The number of free parameters."""
        n_components, n_features = self.means.shape
        return n_components * (1 + n_features + n_features * (n_features + 1) // 2) - 1

    @staticmethod
    def _unit_covariance(n_features: int) -> np.ndarray:
        return np.eye(n_features)

    def _log_densities(self, points: np.ndarray) -> np.ndarray:
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, self.floor)
        whitened = (points - self.means[:, None]) @ (
            eigenvectors / np.sqrt(variances)[:, None]
        )
        sq_distances = np.einsum("cpw,cpw->cp", whitened, whitened)
        return -0.5 * (
            sq_distances + np.log(2 * np.pi * variances).sum(axis=1)[:, None]
        )

    def _moments(
        self, points: np.ndarray, probabilities: np.ndarray
    ) -> list[np.ndarray]:
        centred = points - self.means[:, None]
        weighted = centred * probabilities[:, :, None]
        second_moment = weighted.transpose(0, 2, 1) @ centred
        return [weighted.sum(axis=1), second_moment.reshape(len(second_moment), -1)]

    def _covariance(
        self, mean_shift: np.ndarray, second_moment: np.ndarray
    ) -> np.ndarray:
        second_moment = second_moment.reshape(len(mean_shift), len(mean_shift))
        return (
            (second_moment + second_moment.T) / 2
            - np.outer(mean_shift, mean_shift)
            + self.floor * np.eye(len(mean_shift))
        )


class DiagonalMixture(Mixture):
    """A mixture with diagonal covariances; each variance is clipped to at least `floor`."""

    @staticmethod
    def _unit_covariance(n_features: int) -> np.ndarray:
        return np.ones(n_features)

    def _log_densities(self, points: np.ndarray) -> np.ndarray:
        precisions = 1 / self.covariances
        constant_terms = self.means**2 * precisions + np.log(
            2 * np.pi * self.covariances
        )
        point_terms = (
            precisions @ (points * points).T - 2 * (self.means * precisions) @ points.T
        )
        return -0.5 * (point_terms + constant_terms.sum(axis=1)[:, None])

    def _moments(
        self, points: np.ndarray, probabilities: np.ndarray
    ) -> list[np.ndarray]:
        weighted_means = probabilities.sum(axis=1)[:, None] * self.means
        first_moment = probabilities @ points
        second_moment = probabilities @ (points * points)
        return [
            first_moment - weighted_means,
            second_moment - self.means * (2 * first_moment - weighted_means),
        ]

    def _covariance(
        self, mean_shift: np.ndarray, second_moment: np.ndarray
    ) -> np.ndarray:
        return np.maximum(second_moment - mean_shift * mean_shift, self.floor)


@dataclass(frozen=True, eq=False)
class FittedMixture:
    """A fitted mixture with its per-component point counts and total log-likelihood."""

    mixture: Mixture
    sizes: np.ndarray
    log_likelihood: float

    @property
    def n_points(self) -> int:
        """The number of training points."""
        return int(self.sizes.sum())

    @property
    def mean_log_likelihood(self) -> float:
        """The mean log-likelihood per point."""
        return self.log_likelihood / max(self.n_points, 1)


def sample_init_candidates(points: Points, init_config: Draw) -> np.ndarray:
    """Sample candidate initial means for `Mixture.spread_over`."""
    return points.draw(
        CANDIDATES_PER_COMPONENT * init_config.n_clusters, init_config.seed
    )


def fit_mixtures(
    points: Points,
    initial_mixtures: Sequence[Mixture],
    iterations: int,
    tolerance: float = -np.inf,
) -> list[FittedMixture]:
    """Fit each mixture with up to `iterations` EM updates.

    A mixture stops early once its mean log-likelihood improves by less than `tolerance`.
    """
    fitted = [
        FittedMixture(initial, np.zeros(0, np.int64), -np.inf)
        for initial in initial_mixtures
    ]
    pending = {
        index: initial
        for index, initial in enumerate(initial_mixtures)
        if len(initial.shares)
    }
    with points.cached():
        for _ in range(iterations + 1):
            if not pending:
                break
            for index, stats in zip(
                list(pending), _compute_statistics(points, list(pending.values()))
            ):
                mixture = pending.pop(index)
                current = FittedMixture(
                    mixture, stats[:, 0].astype(np.int64), float(stats[:, 1].sum())
                )
                if (
                    current.mean_log_likelihood - fitted[index].mean_log_likelihood
                    >= tolerance
                ):
                    pending[index] = mixture.refitted(stats)
                fitted[index] = current
    return fitted


def _compute_statistics(points: Points, mixtures: list[Mixture]) -> list[np.ndarray]:
    """Compute sufficient statistics for multiple mixtures in a single pass."""
    stats = points.total(
        lambda matrix: np.vstack([mixture.statistics(matrix) for mixture in mixtures])
    )
    return np.split(
        stats, np.cumsum([len(mixture.shares) for mixture in mixtures])[:-1]
    )
