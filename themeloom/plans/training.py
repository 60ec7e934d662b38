"""K-Means training jobs: initialization, resumable and mini-batch fits, and model persistence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sqrt

from themeloom.clustering import lloyd
from themeloom.clustering.bisecting import fit_bisecting_tree, assign_to_leaves
from themeloom.clustering.methods import (
    FIXED_INIT,
    ITERATIONS,
    DEFAULT_INIT,
    fit_kmeans_random_init,
    kmeans,
)
from themeloom.clustering.resumable import fit_with_checkpoints
from themeloom.clustering.scoring import assign
from themeloom.clustering.seeding import Draw, init_random_centroids, random_seed
from themeloom.functions.arrays import index_in
from themeloom.operators.cleaning import build_review_documents
from themeloom.operators.ranking import sample_ids
from themeloom.operators.summaries import cluster_totals
from themeloom.runtime import resolve_output_folder
from themeloom.sources import models
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.tables import read_table, write_table
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import Features, tfidf


def seed_documents(
    spark: SparkSession, data_dir: str, draw: Draw = FIXED_INIT
) -> DataFrame:
    """Sample the lines that initialize K-Means; for a given seed, a larger k extends the sample."""
    lines = read_table(spark, data_dir, "review_lines")
    # Sampling reads only the id column; the filter then skips files without any sampled id.
    ids = sample_ids(lines, "line_id", draw.n_clusters, draw.seed)
    return lines.where(col("line_id").isin(ids)).select(
        index_in(ids, col("line_id")).alias("cluster_id"), "line_id", "line"
    )


def random_start_sample(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Sample five lines uniformly and number them; non-deterministic unless `seed` is set."""
    return seed_documents(spark, data_dir, _random_draw(seed))


def _random_draw(seed: int | None) -> Draw:
    return Draw(FIXED_INIT.n_clusters, random_seed() if seed is None else seed)


def sparse_kmeans_centroids(
    spark: SparkSession,
    data_dir: str,
    corpus: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Return term-count K-Means centroids, initialized from the random lines listed in `start_ids`.

    `corpus` is an optional path to text files to use instead of the corpus table.
    """
    counts = Features(load_corpus_documents(spark, data_dir, corpus)).counts
    init_config = _random_draw(seed)
    sampled_ids = sample_ids(
        counts.documents(), "doc_id", init_config.n_clusters, init_config.seed
    )
    start_ids = lit(sampled_ids).cast("array<bigint>")
    centroids = (
        fit_kmeans_random_init(counts, init_config).means().where(isnotnull("term"))
    )
    return centroids.select(
        "cluster_id", "term", "weight", start_ids.alias("start_ids")
    )


def lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the saved centroids; return each non-empty cluster's size and mean."""
    counts = DocumentVectors.of(load_corpus_documents(spark, data_dir))
    means = lloyd.average(counts, models.saved_centroids(spark, data_dir)).means()
    return means.where(isnotnull("term")).select("cluster_id", "term", "size", "weight")


def kmeans_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pause_after: int = 7
) -> DataFrame:
    """Fit term-count K-Means in two phases, resuming the second solely from checkpoints.

    Every iteration is checkpointed to `saves`, and the final labels are written to `assignments`.
    To resume a run interrupted at any point, call this again with the same `out_dir`.
    """
    output_folder = resolve_output_folder(spark, out_dir, "kmeans_resume")
    counts = Features(load_corpus_documents(spark, data_dir)).counts
    fit_with_checkpoints(
        spark,
        counts,
        FIXED_INIT,
        min(pause_after, ITERATIONS),
        f"{output_folder}/saves",
    )
    centroids = fit_with_checkpoints(
        spark, counts, FIXED_INIT, ITERATIONS, f"{output_folder}/saves"
    )
    return write_table(
        _select_line_labels(assign(counts, centroids)), f"{output_folder}/assignments"
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the saved centroids until convergence and report how far each one shifted.

    The new centroids are written to `centroids`, using the `saved_centroids` schema.
    """
    counts = Features(load_corpus_documents(spark, data_dir)).counts
    saved = models.saved_centroids(spark, data_dir)
    n_iterations, final = lloyd.last(
        enumerate(lloyd.iterate_kmeans(counts, saved, ITERATIONS), 1), (0, saved)
    )
    output_folder = resolve_output_folder(spark, out_dir, "kmeans_warm_start")
    refitted = models.write_centroids(final.means(), f"{output_folder}/centroids")

    negated_saved = read_table(spark, data_dir, "saved_centroids").withColumn(
        "weight", -col("weight")
    )
    shifts = (
        refitted.unionByName(negated_saved)
        .groupBy("cluster_id", "term")
        .agg(F.sum("weight").alias("change"))
        .groupBy("cluster_id")
        .agg(sqrt(F.sum(col("change") * col("change"))).alias("shift"))
    )
    clusters = cluster_totals(assign(counts, final)).join(shifts, "cluster_id")
    return clusters.withColumn("n_rounds", lit(n_iterations))


def kmeans_unit_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-Means on L2-normalized TF-IDF, which avoids one dominant cluster plus singletons."""
    return kmeans(Features(load_corpus_documents(spark, data_dir)).unit_tfidf).summary()


def minibatch_kmeans(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Fit centroids on a random `fraction` per step and return them with the full-corpus WSSE."""
    vectors = Features(load_corpus_documents(spark, data_dir)).unit_tfidf
    initial_centroids = init_random_centroids(vectors, [FIXED_INIT])
    centroids = lloyd.fit_minibatch(
        vectors, initial_centroids, ITERATIONS, fraction, FIXED_INIT.seed
    )
    wsse = assign(vectors, centroids).agg(F.sum("sq_dist")).collect()[0][0]
    means = centroids.means().where(isnotnull("term"))
    return means.select(
        "cluster_id", "term", "weight", lit(wsse).cast("double").alias("wsse")
    )


def kmeans_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train K-Means on base-10 TF-IDF, write it to `model`, and reload it to label the lines."""
    features = Features(load_corpus_documents(spark, data_dir))
    model_folder = (
        f"{resolve_output_folder(spark, out_dir, 'kmeans_predictions')}/model"
    )
    centroids = fit_kmeans_random_init(features.tfidf_log10, DEFAULT_INIT)
    models.write_tfidf_model(centroids, features.frequencies, model_folder)
    return _select_line_labels(predict(spark, features.counts, model_folder))


def predict(
    spark: SparkSession, counts: DocumentVectors, model_folder: str
) -> DataFrame:
    """Assign term-count vectors to clusters using a model saved by `kmeans_predictions`."""
    centroids, frequencies = models.read_tfidf_model(spark, model_folder)
    return assign(tfidf(counts, frequencies, np.log10), centroids)


def bisecting_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    draw: Draw = DEFAULT_INIT,
) -> DataFrame:
    """Write a bisecting K-Means tree to `model` and reload it to label the corpus and raw reviews.

    `source` is 'train' for corpus lines and 'new' for reviews, which are not used to fit
    the model.
    """
    features = Features(load_corpus_documents(spark, data_dir))
    model_folder = (
        f"{resolve_output_folder(spark, out_dir, 'bisecting_predictions')}/model"
    )
    tree = fit_bisecting_tree(
        features.tfidf_log10, draw.n_clusters, ITERATIONS, draw.seed
    )
    models.write_tree_model(tree.centres(), features.frequencies, model_folder)

    def predict_labels(source: str, counts: DocumentVectors) -> DataFrame:
        return predict_by_tree(spark, counts, model_folder).select(
            lit(source).alias("source"), "doc_id", "path", "cluster_id", "sq_dist"
        )

    review_counts = DocumentVectors.of(
        build_review_documents(read_table(spark, data_dir, "reviews"))
    )
    return predict_labels("train", features.counts).union(
        predict_labels("new", review_counts)
    )


def predict_by_tree(
    spark: SparkSession, counts: DocumentVectors, model_folder: str
) -> DataFrame:
    """Assign term-count vectors to clusters using a model saved by `bisecting_predictions`."""
    centroids, frequencies = models.read_tree_model(spark, model_folder)
    return assign_to_leaves(tfidf(counts, frequencies, np.log10), centroids)


def _select_line_labels(assignments: DataFrame) -> DataFrame:
    return assignments.select(col("doc_id").alias("line_id"), "cluster_id", "sq_dist")
