"""Quality metrics and diagnostics for the corpus clusters defined by the saved centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from themeloom.clustering.quality import ClusterAssignment
from themeloom.clustering.scoring import with_cluster_labels
from themeloom.functions.text import line_terms
from themeloom.operators.joins import with_join_hint
from themeloom.operators.profiles import (
    find_distinctive_terms,
    find_outliers,
    compute_term_coherence,
    with_main_term,
)
from themeloom.operators.ranking import top_per_group, summary_window
from themeloom.operators.sketches import aggregate_sketches
from themeloom.operators.summaries import get_top_terms
from themeloom.plans.scoring import assign_to_saved_centroids
from themeloom.runtime import materialize
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import read_table
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import sum_by_cluster, binarize

# A KLL sketch of this size keeps the quantile rank error below 0.1% of the cluster size.
QUANTILE_SKETCH_SIZE = 4000


def _load_saved_partition(spark: SparkSession, data_dir: str) -> ClusterAssignment:
    count_vectors = DocumentVectors.of(load_corpus_documents(spark, data_dir))
    return ClusterAssignment(count_vectors, saved_centroids(spark, data_dir))


def _with_line_text(selected_docs: DataFrame, data_dir: str) -> DataFrame:
    """Join the text back onto a few selected documents, which is cheaper than carrying it on every row."""
    ids = with_join_hint(
        materialize(selected_docs.withColumnRenamed("doc_id", "line_id"))
    )
    return read_table(selected_docs.sparkSession, data_dir, "review_lines").join(
        ids, "line_id"
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score per cluster and over all lines."""
    silhouettes = _load_saved_partition(spark, data_dir).silhouettes()
    clusters = silhouettes.groupBy("cluster_id").agg(
        count("*").alias("size"), F.sum("silhouette").alias("total")
    )
    overall_mean = F.sum("total").over(summary_window()) / F.sum("size").over(
        summary_window()
    )
    cluster_mean = col("total") / col("size")
    return clusters.select(
        "cluster_id",
        "size",
        cluster_mean.alias("silhouette"),
        overall_mean.alias("overall"),
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise cluster overlap; high values indicate candidates for merging."""
    return _load_saved_partition(spark, data_dir).separation()


def cluster_exemplars(
    spark: SparkSession, data_dir: str, per_cluster: int = 5
) -> DataFrame:
    """Return the lines nearest to each centroid, for manual review and cluster labelling."""
    assignments = assign_to_saved_centroids(
        load_corpus_documents(spark, data_dir), data_dir
    )
    nearest = top_per_group(
        assignments, ["cluster_id"], ["sq_dist", "doc_id"], per_cluster, "doc_rank"
    )
    return _with_line_text(nearest, data_dir).select(
        "cluster_id", "doc_rank", "line_id", "sq_dist", "line"
    )


def cluster_outliers(
    spark: SparkSession, data_dir: str, n_stddevs: float = 3.0
) -> DataFrame:
    """Return lines unusually far from their centroid, with the term contributing most to the distance."""
    outliers = find_outliers(
        assign_to_saved_centroids(load_corpus_documents(spark, data_dir), data_dir),
        n_stddevs,
    )
    outlier_docs = (
        _with_line_text(outliers, data_dir)
        .withColumn("terms", line_terms(col("line")))
        .drop("line")
    )
    return with_main_term(outlier_docs, read_table(spark, data_dir, "saved_centroids"))


def cluster_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms that best distinguish each cluster from the rest of the corpus."""
    count_vectors = DocumentVectors.of(load_corpus_documents(spark, data_dir))
    sums = sum_by_cluster(
        binarize(
            with_cluster_labels(
                count_vectors, saved_centroids(spark, data_dir), "cluster_id"
            )
        )
    )
    cluster_doc_freqs = (
        sums.means().dropna().withColumn("df_in", col("total").cast("long"))
    )
    return find_distinctive_terms(
        cluster_doc_freqs, n_docs=int(sums.heads()["size"].sum())
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's radius as quantiles of squared centroid distance, using a KLL sketch."""
    assignments = assign_to_saved_centroids(
        load_corpus_documents(spark, data_dir), data_dir
    )
    sketch = kll_sketch_agg_double("sq_dist", QUANTILE_SKETCH_SIZE)
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    ]
    clusters = aggregate_sketches(
        assignments, "cluster_id", sketch, kll_merge_agg_double
    )
    return clusters.select("cluster_id", col("n").alias("size"), *quantiles)


def cluster_term_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how often each saved centroid's top ten terms co-occur in the same lines."""
    centroids = read_table(spark, data_dir, "saved_centroids")
    top_terms = get_top_terms(centroids, ["cluster_id"], decimals=None)
    return compute_term_coherence(top_terms, load_corpus_documents(spark, data_dir))
