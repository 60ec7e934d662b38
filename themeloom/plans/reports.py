"""Cluster a corpus with one of five methods and write a JSON report.

Each method's job clusters the `review_lines` table with that method's defaults. Pass `options`
to override `corpus`, `n_clusters`, `iterations` and `seed`; see `cluster_corpus`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
)

from themeloom.clustering.methods import (
    ITERATIONS,
    METHODS,
    ClusteringResult,
    RunConfig,
)
from themeloom.operators.cleaning import build_review_documents, remove_stop_words
from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.corpus import read_documents
from themeloom.sources.models import write_centroids
from themeloom.sources.reports import write_report
from themeloom.sources.tables import read_table, table_path, write_lines
from themeloom.vectors.features import Features


@dataclass(frozen=True)
class Report:
    """A run's clustering result, summary (cluster_id, size, error, terms, wsse) and report path."""

    clustering: ClusteringResult
    summary: DataFrame
    path: str


def cluster_corpus(
    spark: SparkSession,
    corpus: str | DataFrame,
    method: str,
    n_clusters: int | None = None,
    iterations: int = ITERATIONS,
    out_dir: str | None = None,
    seed: int | None = None,
) -> Report:
    """Cluster a corpus and write the report `clusters_<method>_<n_clusters>_<iterations>.json`.

    Args:
        corpus: Path to text files with one review per line, path to a `.parquet` table
            (line_id, line), or a DataFrame of documents (doc_id, terms).
        method: Method code: W, T, K, B or G.
        n_clusters: Defaults to 5 for W and T, and 8 for the other methods.
        seed: Defaults to 20181031 for W and T, and 42 for the other methods.
    """
    config = RunConfig.of(method, n_clusters, iterations, seed)
    docs = corpus if isinstance(corpus, DataFrame) else read_documents(spark, corpus)
    clustering = config.cluster(Features(docs))
    summary = materialize(clustering.summary())
    output_folder = resolve_output_folder(spark, out_dir, "cluster_corpus")
    path = (
        f"{output_folder}/clusters_{method}_{config.draw.n_clusters}_{iterations}.json"
    )
    write_report(summary, config.algorithm, path)
    return Report(clustering, summary, path)


def _run_report(
    spark: SparkSession,
    data_dir: str,
    method: str,
    out_dir: str | None,
    options: Mapping,
) -> Report:
    kwargs = {"corpus": table_path(data_dir, "review_lines"), **options}
    return cluster_corpus(spark, method=method, out_dir=out_dir, **kwargs)


def kmeans_wordcount_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run K-Means on word counts (method W) and return each cluster's size, error and top terms."""
    report = _run_report(spark, data_dir, "W", out_dir, options)
    return report.summary.withColumn("algorithm", lit(METHODS["W"].algorithm))


def kmeans_tfidf_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run K-Means on TF-IDF (method T) and return each cluster's size, error and top terms."""
    report = _run_report(spark, data_dir, "T", out_dir, options)
    return report.summary.withColumn("algorithm", lit(METHODS["T"].algorithm))


def kmeans_parallel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run K-Means with k-means|| init (method K) and return centroid term weights and metrics."""
    report = _run_report(spark, data_dir, "K", out_dir, options)
    is_top = coalesce(array_contains("terms", col("term")), lit(False))
    centroids = lookup_join(report.clustering.centres, report.summary, ["cluster_id"])
    return centroids.where(isnotnull("size")).select(
        "cluster_id", "term", "weight", is_top.alias("is_top"), "size", "error", "wsse"
    )


def bisecting_kmeans_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run bisecting K-Means (method B) and return each line's cluster assignment.

    Also writes the leaf centroids to `centres`.
    """
    output_folder = resolve_output_folder(spark, out_dir, "bisecting_kmeans_report")
    report = _run_report(spark, data_dir, "B", output_folder, options)
    write_centroids(report.clustering.centres, f"{output_folder}/centres")
    assignments = lookup_join(
        report.clustering.assignments, report.summary, ["cluster_id"], demand="size"
    )
    return assignments.select(
        col("doc_id").alias("line_id"), "cluster_id", "sq_dist", "size", "error", "wsse"
    )


def gaussian_mixture_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Fit a Gaussian mixture (method G) and return each component's parameters.

    Only the terms with the highest document frequency are included.
    """
    report = _run_report(spark, data_dir, "G", out_dir, options)
    return report.clustering.centres.withColumnRenamed("weight", "mean").select(
        "cluster_id", "term", "share", "mean", "variance", "size", "log_likelihood"
    )


def raw_reviews_to_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: clean reviews, remove stop words, write `corpus` and run method T."""
    output_folder = resolve_output_folder(spark, out_dir, "raw_reviews_to_report")
    docs = build_review_documents(read_table(spark, data_dir, "reviews"))
    docs = materialize(
        remove_stop_words(docs, read_table(spark, data_dir, "stop_words"))
    )
    write_lines(docs.select(concat_ws(" ", "terms")), f"{output_folder}/corpus")
    return cluster_corpus(spark, docs, "T", out_dir=output_folder).summary
