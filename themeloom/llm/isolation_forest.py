"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points` points."""
    if n_points < 3:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row; node `i` has children `2i` and `2i + 1`.

    A point goes right if its feature value exceeds the split threshold in `cuts`. Unsplit nodes
    send all points left. `path_lengths` holds the path length of each last-level node, normalized
    by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of `sample_size` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        n_leaves = 1 << max_depth
        shape = (n_trees, n_leaves)
        forest = cls(np.zeros(shape, int), np.full(shape, np.inf), np.ones(shape))

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            if depth == max_depth or (low == high).all():
                path_length = (
                    depth + average_path_length(len(samples))
                ) / average_path_length(sample_size)
                forest.path_lengths[tree, (node << max_depth - depth) - n_leaves] = (
                    path_length
                )
                return
            feature = rng.choice(np.flatnonzero(low < high))
            threshold = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            build_subtree(tree, 2 * node, samples[samples[:, feature] <= threshold])
            build_subtree(tree, 2 * node + 1, samples[samples[:, feature] > threshold])

        for tree in range(n_trees if sample_size > 1 else 0):
            build_subtree(tree, 1, rng.choice(points, sample_size, replace=False))
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, near 1 for anomalies."""
        n_trees, n_leaves = self.cuts.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(points), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return 2 ** -self.path_lengths[trees, nodes - n_leaves].mean(axis=1)
