"""Model selection and validation across cluster counts, seeds, features and algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    transform,
    try_divide,
    when,
)

from themeloom.clustering import lloyd
from themeloom.clustering.methods import (
    FIXED_INIT,
    ITERATIONS,
    DEFAULT_INIT,
    bisecting_kmeans,
    fit_kmeans_random_init,
    kmeans,
    fit_kmeans_parallel_init,
)
from themeloom.clustering.quality import ClusterAssignment, with_adjusted_rand
from themeloom.clustering.scoring import assign, nearest_per_run
from themeloom.clustering.seeding import Draw, init_random_centroids
from themeloom.functions.distances import TIE_TOLERANCE
from themeloom.operators.cleaning import build_review_documents
from themeloom.operators.ranking import summary_window
from themeloom.operators.summaries import cluster_totals
from themeloom.runtime import map_concurrently, materialize, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.models import write_centroids
from themeloom.sources.tables import read_table
from themeloom.vectors.features import (
    Features,
    sum_by_corpus,
    document_frequencies,
    tfidf,
)
from themeloom.vectors.sums import VectorSums

DEFAULT_SEEDS = range(FIXED_INIT.seed, FIXED_INIT.seed + 4)


def wsse_by_k(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 5, 8, 12)
) -> DataFrame:
    """Compute the WSSE elbow curve of TF-IDF K-Means, fitting all `ks` in shared passes."""
    vectors = Features(load_corpus_documents(spark, data_dir)).tfidf_ln
    centroids = fit_kmeans_random_init(vectors, *[Draw(k, FIXED_INIT.seed) for k in ks])
    clusters = cluster_totals(assign(vectors, centroids), ["run", "cluster_id"])
    runs = clusters.groupBy("run").agg(
        get(lit(list(ks)), col("run").cast("int")).alias("k"),
        F.sum("error").alias("wsse"),
        count("*").alias("n_found"),
        F.max("size").alias("largest_size"),
        count_if(col("size") == 1).alias("n_singletons"),
    )
    return runs.drop("run")


def kmeans_best_of_seeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seeds: Sequence[int] = DEFAULT_SEEDS,
) -> DataFrame:
    """Fit TF-IDF K-Means for each seed in shared passes and write the best run to `centroids`."""
    vectors = Features(load_corpus_documents(spark, data_dir)).tfidf_ln
    centroids = fit_kmeans_random_init(
        vectors, *[Draw(FIXED_INIT.n_clusters, seed) for seed in seeds]
    )
    clusters = cluster_totals(assign(vectors, centroids), ["run", "cluster_id"])
    runs = clusters.groupBy("run").agg(
        get(lit(list(seeds)), col("run").cast("int")).cast("long").alias("seed"),
        F.sum("error").alias("wsse"),
        sort_array(collect_list("size"), asc=False).alias("sizes"),
    )
    has_min_wsse = col("wsse") <= F.min("wsse").over(summary_window()) * (
        1 + TIE_TOLERANCE
    )
    best_seed = F.min(when(has_min_wsse, col("seed"))).over(summary_window())
    runs = materialize(runs.withColumn("is_best", col("seed") == best_seed))

    best_centroids = centroids.means().join(
        broadcast(runs.where("is_best")), "run", "left_semi"
    )
    write_centroids(
        best_centroids,
        f"{resolve_output_folder(spark, out_dir, 'kmeans_best_of_seeds')}/centroids",
    )
    return runs.drop("run")


def kmeans_convergence_trace(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the WSSE and number of reassigned lines per iteration of term-count K-Means."""
    counts = Features(load_corpus_documents(spark, data_dir)).counts
    initial_centroids = init_random_centroids(counts, [FIXED_INIT])
    history = list(lloyd.iterate_kmeans(counts, initial_centroids, iterations))

    # Score the centroids of all iterations in one extra pass to avoid persisting labels.
    inputs = enumerate([initial_centroids, *history[:-1]])
    as_runs = [
        centroids.renamed(centroids.heads().assign(run=run))
        for run, centroids in inputs
    ]
    labels = nearest_per_run(counts, VectorSums.added(as_runs)).select("choices")
    changed = transform(
        "choices",
        lambda current, i: current["cluster_id"] != get("choices", i - 1)["cluster_id"],
    )
    reassignments = labels.select(posexplode(changed).alias("run", "changed")).where(
        "changed"
    )
    n_moved = dict(reassignments.groupBy("run").count().collect())

    # After convergence, repeat the last result for the remaining iterations.
    cluster_stats = [
        history[min(run, len(history) - 1)].heads() for run in range(iterations)
    ]
    trace = {
        "round_no": pa.array(range(1, iterations + 1), pa.int32()),
        "wsse": [float(clusters["error"].sum()) for clusters in cluster_stats],
        "n_found": [len(clusters) for clusters in cluster_stats],
        "n_moved": pa.array(
            [None, *(n_moved.get(n, 0) for n in range(1, iterations))], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(trace))


def feature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the term-count and TF-IDF clusterings and add their adjusted Rand index."""
    features = Features(load_corpus_documents(spark, data_dir))
    feature_sets = {
        "count_cluster": features.counts,
        "tfidf_cluster": features.tfidf_ln,
    }
    count_labels, tfidf_labels = (
        clustering.assignments.select("doc_id", col("cluster_id").alias(name))
        for name, clustering in zip(
            feature_sets, map_concurrently(spark, kmeans, feature_sets.values())
        )
    )
    joined = count_labels.join(tfidf_labels.hint("merge"), "doc_id")
    return with_adjusted_rand(
        joined.groupBy(*feature_sets).agg(count("*").alias("n_docs")), *feature_sets
    )


def kmeans_holdout_cost(
    spark: SparkSession, data_dir: str, test_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Fit IDF and K-Means on reviews before `test_from` and compare train and test error."""
    split = when(col("posted_at").cast("date") < test_from, "train").otherwise("test")
    reviews = read_table(spark, data_dir, "reviews").where(isnotnull("posted_at"))
    counts = Features(
        build_review_documents(reviews.withColumn("split", split), "split")
    ).counts
    vectors = tfidf(counts, document_frequencies(counts.where("split", ["train"])))
    centroids = fit_kmeans_random_init(
        vectors.where("split", ["train"]).store(), FIXED_INIT
    )
    return cluster_totals(assign(vectors, centroids), ["split", "cluster_id"]).select(
        "split", "cluster_id", "size", (col("error") / col("size")).alias("mean_error")
    )


def compare_clusterers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line labels and explained variance for K-Means (K) and bisecting K-Means (B)."""
    features = Features(load_corpus_documents(spark, data_dir))
    vectors = features.tfidf_log10

    def fit_and_assign(method: str) -> DataFrame:
        if method == "B":
            assignments = bisecting_kmeans(
                features, DEFAULT_INIT, ITERATIONS
            ).assignments
        else:
            centroids = fit_kmeans_parallel_init(vectors, DEFAULT_INIT, ITERATIONS)
            assignments = ClusterAssignment(vectors, centroids).own_distances()
        return assignments.select(
            lit(method).alias("method_code"), "doc_id", "cluster_id", "sq_dist"
        )

    labels = materialize(
        DataFrame.union(*map_concurrently(spark, fit_and_assign, "KB"))
    )
    wsse_by_method = labels.groupBy("method_code").agg(F.sum("sq_dist").alias("wsse"))
    total_sq_dist = (
        assign(vectors, sum_by_corpus(vectors)).agg(F.sum("sq_dist")).collect()[0][0]
    )
    total_error = lit(total_sq_dist).cast("double")
    return labels.join(broadcast(wsse_by_method), "method_code").select(
        "method_code",
        col("doc_id").alias("line_id"),
        "cluster_id",
        total_error.alias("total_error"),
        "wsse",
        (1 - try_divide("wsse", total_error)).alias("explained"),
    )
