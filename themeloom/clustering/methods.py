"""The five corpus clustering methods, each identified by a one-letter code."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructField

from themeloom.clustering import lloyd
from themeloom.clustering.bisecting import fit_bisecting_tree
from themeloom.clustering.mixtures import (
    DiagonalMixture,
    fit_mixtures,
    sample_init_candidates,
)
from themeloom.clustering.scoring import assign
from themeloom.clustering.seeding import (
    Draw,
    init_random_centroids,
    init_parallel_centroids,
)
from themeloom.functions.arrays import index_in
from themeloom.operators.summaries import WEIGHT_DECIMALS, summarize_clusters
from themeloom.vectors.documents import StoredVectors
from themeloom.vectors.features import Features
from themeloom.vectors.reduction import frequent_term_tfidf
from themeloom.vectors.sums import VectorSums

ITERATIONS = 20
# Default initialization for the fixed-iteration (W, T) and early-stopping (K, B, G) methods.
FIXED_INIT = Draw(n_clusters=5, seed=20181031)
DEFAULT_INIT = Draw(n_clusters=8, seed=42)

MIXTURE_TERMS = 200
MIXTURE_VARIANCE_FLOOR = 0.001
MIXTURE_TOLERANCE = 0.01


@dataclass(frozen=True)
class ClusteringResult:
    """The result of a clustering run.

    Attributes:
        assignments: (doc_id, cluster_id, sq_dist), one row per document.
        centres: (cluster_id, term, weight), plus the other model parameters for a mixture.
        decimals: rounding precision for weights when ranking top terms; None disables rounding.
    """

    assignments: DataFrame
    centres: DataFrame
    decimals: int | None = WEIGHT_DECIMALS

    @staticmethod
    def around(vectors: StoredVectors, centroids: VectorSums) -> ClusteringResult:
        """Build a result by assigning each document to its nearest centroid."""
        centres_df = centroids.means().select("cluster_id", "term", "weight")
        return ClusteringResult(assign(vectors, centroids), centres_df)

    def summary(self) -> DataFrame:
        """Return (cluster_id, size, error, terms, wsse) for each non-empty cluster."""
        return summarize_clusters(self.assignments, self.centres, self.decimals).where(
            col("size") > 0
        )


def fit_kmeans_random_init(
    vectors: StoredVectors, *init_configs: Draw, iterations: int = ITERATIONS
) -> VectorSums:
    """Fit fixed-iteration K-Means initialized from random documents, one run per config."""
    return lloyd.fit(vectors, init_random_centroids(vectors, init_configs), iterations)


def kmeans(
    vectors: StoredVectors, draw: Draw = FIXED_INIT, iterations: int = ITERATIONS
) -> ClusteringResult:
    """Fit fixed-iteration K-Means with random initialization, then run a final assignment step."""
    return ClusteringResult.around(
        vectors, fit_kmeans_random_init(vectors, draw, iterations=iterations)
    )


def fit_kmeans_parallel_init(
    vectors: StoredVectors, draw: Draw, iterations: int
) -> VectorSums:
    """Fit K-Means with k-means|| initialization and return the centroids."""
    return lloyd.fit(
        vectors, init_parallel_centroids(vectors, draw), iterations, lloyd.TOLERANCE
    )


def word_count_kmeans(
    features: Features, draw: Draw, iterations: int
) -> ClusteringResult:
    """Method W: fixed-iteration K-Means on word counts."""
    return kmeans(features.counts, draw, iterations)


def tfidf_kmeans(features: Features, draw: Draw, iterations: int) -> ClusteringResult:
    """Method T: fixed-iteration K-Means on natural-log TF-IDF."""
    return kmeans(features.tfidf_ln, draw, iterations)


def parallel_kmeans(
    features: Features, draw: Draw, iterations: int
) -> ClusteringResult:
    """Method K: K-Means with k-means|| initialization on base-10 TF-IDF."""
    centroids = fit_kmeans_parallel_init(features.tfidf_log10, draw, iterations)
    return replace(
        ClusteringResult.around(features.tfidf_log10, centroids), decimals=None
    )


def bisecting_kmeans(
    features: Features, draw: Draw, iterations: int
) -> ClusteringResult:
    """Method B: bisecting K-Means on base-10 TF-IDF; leaves are numbered from left to right."""
    tree = fit_bisecting_tree(
        features.tfidf_log10, draw.n_clusters, iterations, draw.seed
    )
    leaf_index = index_in(tree.means.heads()["corpus"].tolist(), col("corpus"))
    return ClusteringResult(
        assign(tree.leaves, tree.means).withColumn("cluster_id", leaf_index),
        tree.means.means().select(leaf_index.alias("cluster_id"), "term", "weight"),
    )


def gaussian_mixture(
    features: Features, draw: Draw, iterations: int
) -> ClusteringResult:
    """Method G: diagonal Gaussian mixture on the base-10 TF-IDF of the most common terms.

    Each document is assigned to its most probable component. Its error is the squared distance to
    that component's mean, over the selected terms.
    """
    terms, points = frequent_term_tfidf(features, MIXTURE_TERMS)
    candidates = sample_init_candidates(points, draw)
    initial = DiagonalMixture.spread_over(candidates, draw, MIXTURE_VARIANCE_FLOOR)
    (fitted,) = fit_mixtures(points, [initial], iterations, MIXTURE_TOLERANCE)
    mixture = fitted.mixture

    def assign_components(matrix: np.ndarray) -> dict:
        cluster_ids = mixture.memberships(matrix)[0].argmax(axis=0)
        residuals = matrix - mixture.means[cluster_ids]
        return {
            "cluster_id": cluster_ids,
            "sq_dist": (residuals * residuals).sum(axis=1),
        }

    fields = [
        StructField("cluster_id", LongType()),
        StructField("sq_dist", DoubleType()),
    ]
    assignments_df = points.with_columns(assign_components, fields)
    component_ids = np.repeat(np.arange(len(mixture.shares)), len(terms))
    parameters = {
        "cluster_id": component_ids,
        "term": pa.array(terms * len(mixture.shares), pa.string()),
        "weight": mixture.means.ravel(),
        "variance": mixture.covariances.ravel(),
        "share": mixture.shares[component_ids],
        "size": fitted.sizes[component_ids],
        "log_likelihood": np.full(len(component_ids), fitted.mean_log_likelihood),
    }
    return ClusteringResult(
        assignments_df,
        assignments_df.sparkSession.createDataFrame(pa.table(parameters)),
    )


@dataclass(frozen=True)
class ClusteringMethod:
    """A clustering method's display name, default initialization and entry point."""

    algorithm: str
    usual_draw: Draw
    cluster: Callable[[Features, Draw, int], ClusteringResult]


METHODS = {
    "W": ClusteringMethod("K-means", FIXED_INIT, word_count_kmeans),
    "T": ClusteringMethod("TF-IDF", FIXED_INIT, tfidf_kmeans),
    "K": ClusteringMethod("K-means", DEFAULT_INIT, parallel_kmeans),
    "B": ClusteringMethod("Bisecting K-Means", DEFAULT_INIT, bisecting_kmeans),
    "G": ClusteringMethod("Gaussian Mixture", DEFAULT_INIT, gaussian_mixture),
}


@dataclass(frozen=True)
class RunConfig:
    """Validated arguments for one clustering run."""

    letter: str
    draw: Draw
    iterations: int

    @staticmethod
    def of(
        method: str,
        n_clusters: int | None = None,
        iterations: int = ITERATIONS,
        seed: int | None = None,
    ) -> RunConfig:
        """Validate the arguments and fill in the method's default cluster count and seed."""
        if method not in METHODS:
            raise ValueError(
                f"unknown method {method!r}; choose one of {', '.join(METHODS)}"
            )
        defaults = METHODS[method].usual_draw
        n_clusters = defaults.n_clusters if n_clusters is None else n_clusters
        if n_clusters < 1 or iterations < 1:
            raise ValueError(
                "the numbers of clusters and iterations must be at least 1"
            )
        return RunConfig(
            method,
            Draw(n_clusters, defaults.seed if seed is None else seed),
            iterations,
        )

    @property
    def algorithm(self) -> str:
        """The method's display name in reports."""
        return METHODS[self.letter].algorithm

    def cluster(self, features: Features) -> ClusteringResult:
        """Run the configured clustering method on a corpus."""
        return METHODS[self.letter].cluster(features, self.draw, self.iterations)
