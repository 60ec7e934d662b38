"""Cluster quality metrics: cohesion, separation and agreement between clusterings.

None of these metrics compares documents pairwise: a cluster's mean and variance are sufficient
statistics for the distances to its members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide
from pyspark.sql.types import DoubleType, StructField

from themeloom.clustering.scoring import with_cluster_labels, sq_distances
from themeloom.functions.distances import TIE_TOLERANCE
from themeloom.operators.ranking import summary_window
from themeloom.runtime import materialize
from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import sum_by_cluster
from themeloom.vectors.geometry import centroid_dot_products, pairwise_sq_distances
from themeloom.vectors.sums import VectorSums


class ClusterAssignment:
    """Documents assigned to their nearest centroids, and the resulting cluster means."""

    def __init__(self, vectors: DocumentVectors, centroids: VectorSums):
        self._members = with_cluster_labels(vectors, centroids, "cluster_id").store()
        self._means = sum_by_cluster(self._members)

    def own_distances(self) -> DataFrame:
        """Return (doc_id, cluster_id, sq_dist), measured from each document to its cluster mean."""

        def compute_distances(block: Block, means: Block) -> dict:
            return {
                "sq_dist": sq_distances(block, means)[
                    _own_cluster_indices(block, means)
                ]
            }

        field = StructField("sq_dist", DoubleType())
        return self._members.with_columns(compute_distances, [field], self._means)

    def silhouettes(self) -> DataFrame:
        """Return (doc_id, cluster_id, silhouette), using squared Euclidean distance.

        The silhouette is 0 for a document in a singleton cluster, or if there is only one cluster.
        """
        field = StructField("silhouette", DoubleType())
        return self._members.with_columns(_silhouettes, [field], self._means)

    def separation(self) -> DataFrame:
        """Return (cluster_id, other_id, distance, spread, overlap) for each ordered cluster pair.

        Spread is the average distance from a cluster's members to its mean. Overlap is the sum of
        two clusters' spreads divided by the distance between their means.
        """
        cluster_ids = self._means.heads()["cluster_id"].to_numpy(np.int64)
        distances = np.sqrt(pairwise_sq_distances(centroid_dot_products(self._means)))
        i, j = np.nonzero(~np.eye(len(cluster_ids), dtype=bool))
        pairs = {
            "cluster_id": cluster_ids[i],
            "other_id": cluster_ids[j],
            "distance": distances[i, j],
        }
        spreads_df = materialize(
            self.own_distances()
            .groupBy("cluster_id")
            .agg(avg(sqrt("sq_dist")).alias("spread"))
        )
        overlap = try_divide(col("spread") + col("other_spread"), "distance")
        return (
            spreads_df.sparkSession.createDataFrame(pa.table(pairs))
            .join(spreads_df, "cluster_id")
            .join(spreads_df.toDF("other_id", "other_spread"), "other_id")
            .select(
                "cluster_id", "other_id", "distance", "spread", overlap.alias("overlap")
            )
        )


def _own_cluster_indices(block: Block, means: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each document's assigned cluster in an (n_clusters, n_docs) matrix."""
    cluster_indices = np.searchsorted(
        means.head("cluster_id"), block.head("cluster_id")
    )
    return cluster_indices, np.arange(len(block))


def _silhouettes(block: Block, means: Block) -> dict:
    # Mean squared distance to a cluster's members = squared distance to its mean + its variance.
    sizes = means.head("size").astype(np.float64)
    variances = means.head("error") / sizes - means.head("sq_total") / sizes**2
    mean_sq_dists = (
        sq_distances(block, means)
        + np.where(variances < TIE_TOLERANCE, 0.0, variances)[:, None]
    )

    assigned_indices = _own_cluster_indices(block, means)
    n_other_members = sizes[assigned_indices[0]] - 1
    intra_dist = (
        mean_sq_dists[assigned_indices]
        * (n_other_members + 1)
        / np.maximum(n_other_members, 1)
    )
    mean_sq_dists[assigned_indices] = np.inf
    inter_dist = mean_sq_dists.min(axis=0)
    scale = np.maximum(intra_dist, inter_dist)
    is_defined = (n_other_members > 0) & (scale > 0) & np.isfinite(scale)
    return {
        "silhouette": np.divide(
            inter_dist - intra_dist, scale, np.zeros(len(block)), where=is_defined
        )
    }


def with_adjusted_rand(
    contingency_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add `adjusted_rand` to a contingency table of `n_docs` per cluster pair; 1 if undefined."""
    n_docs = col("n_docs").cast("double")

    def count_pairs(group_size: Column) -> Column:
        """Count the document pairs that share a group, given each cell's group size."""
        return F.sum(n_docs * (group_size - 1) / 2).over(summary_window())

    shared_pairs = count_pairs(n_docs)
    left_pairs = count_pairs(F.sum(n_docs).over(Window.partitionBy(left_col)))
    right_pairs = count_pairs(F.sum(n_docs).over(Window.partitionBy(right_col)))
    total_pairs = count_pairs(F.sum(n_docs).over(summary_window()))
    expected = left_pairs * try_divide(right_pairs, total_pairs)
    adjusted_rand = try_divide(
        shared_pairs - expected, (left_pairs + right_pairs) / 2 - expected
    )
    return contingency_df.withColumn("adjusted_rand", coalesce(adjusted_rand, lit(1.0)))
