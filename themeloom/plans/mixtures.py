"""Fit Gaussian mixture models to the dense review vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, forall, lit, ln, struct
from pyspark.sql.types import BooleanType, LongType, StructField

from themeloom.clustering.methods import ITERATIONS
from themeloom.clustering.mixtures import (
    FittedMixture,
    FullMixture,
    fit_mixtures,
    sample_init_candidates,
)
from themeloom.clustering.seeding import Draw
from themeloom.operators.ranking import summary_window
from themeloom.sources.tables import read_table, spread
from themeloom.vectors.packing import list_column
from themeloom.vectors.points import DOUBLE_ARRAY_TYPE, Points

N_FEATURES = 8
DEFAULT_DRAW = Draw(n_clusters=5, seed=42)
# Regularization added to the covariance diagonal so identical vectors cannot make it singular.
RIDGE = 1e-3
WEAK_RIDGE = 1e-6
# EM stops after MAX_ITERATIONS, or once the log-likelihood gain per vector is below TOLERANCE.
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def _is_valid_vector() -> Column:
    """Check that `features` contains exactly `N_FEATURES` values, all finite."""
    all_finite = forall("features", lambda x: F.abs(x) < float("inf"))
    return coalesce((array_size("features") == N_FEATURES) & all_finite, lit(False))


def _load_valid_points(spark: SparkSession, data_dir: str) -> Points:
    vectors = spread(read_table(spark, data_dir, "review_vectors"), "vector_id")
    return Points.of(
        vectors.where(_is_valid_vector()).withColumnRenamed("vector_id", "doc_id"),
        N_FEATURES,
    )


def _components_to_df(spark: SparkSession, fits: list[FittedMixture]) -> DataFrame:
    """Build a DataFrame with one row per component of each fitted mixture."""

    def to_arrow_table(fit: FittedMixture) -> pa.Table:
        k = len(fit.sizes)
        return pa.table(
            {
                "k": np.full(k, k, np.int32),
                "cluster_id": np.arange(k),
                "n_vectors": np.full(k, fit.n_points),
                "share": fit.mixture.shares,
                "mean": list_column(fit.mixture.means.ravel(), k),
                "covariance": list_column(fit.mixture.covariances.ravel(), k),
                "size": fit.sizes,
                "log_likelihood": np.full(k, fit.log_likelihood),
                "n_parameters": np.full(k, fit.mixture.n_parameters),
            }
        )

    return spark.createDataFrame(pa.concat_tables(map(to_arrow_table, fits)))


def gaussian_mixture_em(
    spark: SparkSession, data_dir: str, init_config: Draw = DEFAULT_DRAW
) -> DataFrame:
    """Fit a reproducible Gaussian mixture with exactly 20 EM iterations.

    Components are initialized as unit-variance Gaussians at sampled vectors.
    `log_likelihood` is the mean over the valid vectors.
    """
    points = _load_valid_points(spark, data_dir)
    initial_mixture = FullMixture.around(
        points.draw(init_config.n_clusters, init_config.seed), variance=1.0, floor=RIDGE
    )
    mean_log_likelihood = (col("log_likelihood") / col("n_vectors")).alias(
        "log_likelihood"
    )
    return _components_to_df(
        spark, fit_mixtures(points, [initial_mixture], ITERATIONS)
    ).select("cluster_id", "share", "mean", "covariance", "size", mean_log_likelihood)


def gaussian_mixture_memberships(
    spark: SparkSession, data_dir: str, init_config: Draw = DEFAULT_DRAW
) -> DataFrame:
    """Return each vector's membership probabilities and most likely component (null if invalid)."""
    points = _load_valid_points(spark, data_dir)
    initial_mixture = FullMixture.spread_over(
        sample_init_candidates(points, init_config), init_config, WEAK_RIDGE
    )
    mixture = fit_mixtures(points, [initial_mixture], MAX_ITERATIONS, TOLERANCE)[
        0
    ].mixture

    def predict_memberships(matrix: np.ndarray) -> dict:
        probabilities = mixture.memberships(matrix)[0]
        return {
            "usable": np.ones(len(matrix), bool),
            "cluster_id": probabilities.argmax(axis=0),
            "probabilities": list_column(probabilities.T.ravel(), len(matrix)),
        }

    fields = [
        StructField("usable", BooleanType()),
        StructField("cluster_id", LongType()),
        StructField("probabilities", DOUBLE_ARRAY_TYPE),
    ]
    scored = points.with_columns(predict_memberships, fields).withColumnRenamed(
        "doc_id", "vector_id"
    )
    invalid_vectors = read_table(spark, data_dir, "review_vectors").where(
        ~_is_valid_vector()
    )
    return scored.unionByName(
        invalid_vectors.select("vector_id", lit(False).alias("usable")),
        allowMissingColumns=True,
    )


def gaussian_mixture_selection(
    spark: SparkSession, data_dir: str, max_k: int = 6
) -> DataFrame:
    """Fit mixtures of 1 to `max_k` components in shared passes; `is_best` flags the lowest BIC."""
    points = _load_valid_points(spark, data_dir)
    init_configs = [Draw(k, DEFAULT_DRAW.seed) for k in range(1, max_k + 1)]
    candidates = sample_init_candidates(points, init_configs[-1])
    initial_mixtures = [
        FullMixture.spread_over(candidates, config, RIDGE) for config in init_configs
    ]
    components = _components_to_df(
        spark, fit_mixtures(points, initial_mixtures, MAX_ITERATIONS, TOLERANCE)
    )

    bic = col("n_parameters") * ln("n_vectors") - 2 * col("log_likelihood")
    best_k = F.min(struct("bic", "k")).over(summary_window())["k"]
    scored = components.withColumn("bic", bic).withColumn("is_best", col("k") == best_k)
    return scored.drop("size", "n_parameters")
