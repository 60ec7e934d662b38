"""Score a corpus against saved centroids without refitting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, sqrt, when

from themeloom.clustering.methods import METHODS
from themeloom.clustering.scoring import all_distances, assign
from themeloom.functions.distances import nearest_candidate
from themeloom.operators.cleaning import tokenize_long_texts
from themeloom.operators.summaries import summarize_clusters
from themeloom.runtime import resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.models import saved_centroids
from themeloom.sources.reports import read_report, write_report
from themeloom.sources.tables import read_table, spread, write_table
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.sums import VectorSums


def assign_to_saved_centroids(docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `terms` with `cluster_id` and `sq_dist` of each document's nearest saved centroid."""
    return assign(
        DocumentVectors.of(docs), saved_centroids(docs.sparkSession, data_dir)
    )


def label_reviews(
    reviews: DataFrame, centroids: VectorSums, *passthrough_cols: str
) -> DataFrame:
    """Assign each distinct review that meets the minimum length to its nearest centroid.

    Returns (doc_id, *passthrough_cols, cluster_id, sq_dist). Deduplication runs after scoring so
    that it shuffles labels instead of review text.
    """
    texts = spread(
        reviews.select(col("review_id").alias("doc_id"), *passthrough_cols, "text")
    )
    assignments = assign(DocumentVectors.of(tokenize_long_texts(texts)), centroids)
    return assignments.select(
        "doc_id", *passthrough_cols, "cluster_id", "sq_dist"
    ).dropDuplicates(["doc_id"])


def _line_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    count_vectors = DocumentVectors.of(load_corpus_documents(spark, data_dir))
    distances = all_distances(count_vectors, saved_centroids(spark, data_dir))
    return distances.select(col("doc_id").alias("line_id"), "candidates")


def doc_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each line's term count vector to every saved centroid."""
    distances = _line_candidates(spark, data_dir).select(
        "line_id", inline("candidates")
    )
    return distances.select("line_id", "cluster_id", sqrt("sq_dist").alias("distance"))


def nearest_centroid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each line's nearest saved centroid and margin over the runner-up to `assignments`."""
    best, second = col("best"), col("second")
    other_candidates = F.filter(
        "candidates", lambda x: x["cluster_id"] != best["cluster_id"]
    )
    margin = second["sq_dist"] - best["sq_dist"]
    assignments = (
        _line_candidates(spark, data_dir)
        .withColumn("best", nearest_candidate(col("candidates")))
        .withColumn("second", nearest_candidate(other_candidates))
        .select(
            "line_id",
            "best.cluster_id",
            "best.sq_dist",
            second["cluster_id"].alias("second_id"),
            when(margin < 0, 0.0).otherwise(margin).alias("margin"),
        )
    )
    return write_table(
        assignments,
        f"{resolve_output_folder(spark, out_dir, 'nearest_centroid')}/assignments",
    )


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, error and top terms of every saved cluster, including empty ones."""
    assignments = assign_to_saved_centroids(
        load_corpus_documents(spark, data_dir), data_dir
    )
    return summarize_clusters(
        assignments, read_table(spark, data_dir, "saved_centroids"), decimals=None
    )


def nested_report_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the non-empty saved clusters to `saved_model_report.json`, and read that file back."""
    path = f"{resolve_output_folder(spark, out_dir, 'nested_report_file')}/saved_model_report.json"
    summary = saved_model_report(spark, data_dir).where(col("size") > 0)
    write_report(summary, METHODS["W"].algorithm, path)
    return read_report(spark, path).toDF("algorithm", "wsse", "clusters")
