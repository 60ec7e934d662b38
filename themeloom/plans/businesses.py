"""Review analysis jobs by business and by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, ln, struct, to_json

from themeloom.clustering.methods import FIXED_INIT, ITERATIONS, fit_kmeans_random_init
from themeloom.clustering.pooled import MAX_TERMS_IN_ROW, cluster_pools
from themeloom.clustering.scoring import assign
from themeloom.functions.arrays import collect_sorted
from themeloom.operators.cleaning import (
    deduplicate_reviews,
    tokenize_long_texts,
    build_review_documents,
)
from themeloom.operators.joins import lookup_join, materialize_for_lookup
from themeloom.operators.summaries import cluster_totals, get_top_terms
from themeloom.operators.weighting import (
    term_counts_by_group,
    term_frequencies_by_group,
)
from themeloom.plans.scoring import label_reviews
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import read_table, write_lines
from themeloom.vectors.features import Features


def business_report_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one compact JSON record per business with its review count for each saved cluster.

    The records are also written as JSON lines to `business_reports`.
    """
    reviews = read_table(spark, data_dir, "reviews")
    assignments = label_reviews(
        reviews, saved_centroids(spark, data_dir), "business_id"
    )
    cluster_distribution = (
        cluster_totals(assignments, ["business_id", "cluster_id"])
        .withColumnRenamed("cluster_id", "id")
        .groupBy("business_id")
        .agg(
            F.sum("size").alias("reviews"),
            collect_sorted("id", "size").alias("clusters"),
        )
    )
    record = struct(
        col("business_id").alias("business-id"),
        col("business_name").alias("name"),
        "reviews",
        "clusters",
    )
    reports = materialize(
        cluster_distribution.join(
            read_table(spark, data_dir, "businesses"), "business_id"
        ).select(
            "business_id", to_json(record, {"ignoreNullFields": "true"}).alias("report")
        )
    )
    output_path = resolve_output_folder(spark, out_dir, "business_report_json")
    write_lines(reports.select("report"), f"{output_path}/business_reports")
    return reports


def business_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top ten terms by mean TF-IDF weight across its reviews.

    Reviews with a null `business_id` count towards the IDF but are excluded from the output.
    """
    docs = build_review_documents(read_table(spark, data_dir, "reviews"), "business_id")
    counts, sizes = term_frequencies_by_group(docs, "business_id")
    n_docs = sizes.agg(F.sum("n_docs")).collect()[0][0]
    doc_freqs = materialize(counts.groupBy("term").agg(F.sum("n").alias("df")))

    business_counts = counts.where(isnotnull("business_id"))
    enriched = materialize_for_lookup(
        lookup_join(business_counts, sizes, ["business_id"], demand="n_docs"), doc_freqs
    )
    weight = col("tf") * ln(lit(n_docs) / col("df")) / col("n_docs")
    centroids = lookup_join(enriched, doc_freqs, ["term"], demand="df").withColumn(
        "weight", weight
    )
    return get_top_terms(centroids, ["business_id", "n_docs"])


def business_clusters(
    spark: SparkSession, data_dir: str, max_terms_in_row: int = MAX_TERMS_IN_ROW
) -> DataFrame:
    """Cluster businesses, treating all reviews of a business as a single document.

    A business with more than `max_terms_in_row` distinct terms is never collected into one task.
    """
    reviews = read_table(spark, data_dir, "reviews").where(isnotnull("business_id"))
    counts, sizes = term_counts_by_group(
        build_review_documents(reviews, "business_id"), "business_id"
    )
    business_counts = counts.withColumnRenamed("business_id", "doc_id")
    labels = cluster_pools(
        business_counts, sizes.count(), FIXED_INIT, ITERATIONS, max_terms_in_row
    )
    return sizes.withColumnRenamed("n_docs", "n_reviews").join(
        labels.withColumnRenamed("doc_id", "business_id"), "business_id"
    )


def kmeans_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate TF-IDF K-Means model per city, training all models in the same data passes."""
    cities = read_table(spark, data_dir, "businesses").select(
        "business_id", col("city").alias("corpus")
    )
    reviews = read_table(spark, data_dir, "reviews")
    reviews = materialize_for_lookup(
        deduplicate_reviews(reviews, "business_id"), cities
    )
    reviews_with_city = lookup_join(reviews, cities, ["business_id"]).where(
        isnotnull("corpus")
    )
    # Range partitioning co-locates a small city's reviews and splits a large city across partitions.
    by_city = reviews_with_city.drop("business_id").repartitionByRange(
        "corpus", "review_id"
    )
    vectors = Features(
        tokenize_long_texts(by_city).withColumnRenamed("review_id", "doc_id")
    ).tfidf_ln
    centroids = fit_kmeans_random_init(vectors, FIXED_INIT)

    keys = ["corpus", "cluster_id"]
    clusters = cluster_totals(assign(vectors, centroids), keys)
    return clusters.join(get_top_terms(centroids.means(), keys), keys).select(
        col("corpus").alias("city"), "cluster_id", "size", "error", "terms"
    )
