"""Analyze the saved text clusters by rating, business category and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from themeloom.operators.joins import lookup_join
from themeloom.operators.ranking import summary_window
from themeloom.operators.summaries import cluster_totals
from themeloom.plans.scoring import label_reviews
from themeloom.runtime import materialize
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import read_table

LOW_RATING = 2


def cluster_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user and business counts, star ratings and useful votes per cluster."""
    reviews = read_table(spark, data_dir, "reviews")
    rated = reviews.withColumn("rating", when(col("stars").between(1, 5), col("stars")))
    passthrough_cols = ["user_id", "business_id", "rating", "useful"]
    assignments = label_reviews(
        rated, saved_centroids(spark, data_dir), *passthrough_cols
    )
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("size"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("business_id").alias("n_businesses"),
        count("rating").alias("n_rated"),
        avg("rating").alias("mean_stars"),
        avg((col("rating") <= LOW_RATING).cast("int")).alias("low_share"),
        F.sum(zeroifnull("useful")).alias("useful_votes"),
    )


def cluster_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each cluster's reviews across business categories.

    `lift` is a category's share of the cluster divided by its share of all reviews. Reviews
    without a known category are grouped under a null category.
    """
    reviews = read_table(spark, data_dir, "reviews")
    assignments = label_reviews(
        reviews, saved_centroids(spark, data_dir), "business_id"
    )
    # Pre-aggregate so the join sees one row per business and cluster, regardless of review count.
    counts = materialize(cluster_totals(assignments, ["business_id", "cluster_id"]))
    cluster_sizes = (
        counts.groupBy("cluster_id")
        .agg(F.sum("size").alias("in_cluster"))
        .withColumn("in_all", F.sum("in_cluster").over(summary_window()))
    )
    category = explode_outer(array_distinct(array_compact("categories")))
    category_counts = (
        counts.join(read_table(spark, data_dir, "businesses"), "business_id", "left")
        .select("cluster_id", "size", category.alias("category"))
        .groupBy("cluster_id", "category")
        .agg(F.sum("size").alias("n_docs"))
        .withColumn("in_category", F.sum("n_docs").over(Window.partitionBy("category")))
    )
    share = col("n_docs") / col("in_cluster")
    lift = share / (col("in_category") / col("in_all"))
    return lookup_join(
        category_counts, materialize(cluster_sizes), ["cluster_id"]
    ).select(
        "cluster_id", "category", "n_docs", share.alias("share"), lift.alias("lift")
    )


def cluster_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved cluster's size, share and mean error for every month with reviews.

    `size_change` is relative to the previous calendar month, or null if that month has no reviews.
    """
    month_start = trunc(col("posted_at").cast("date"), "month")
    reviews = read_table(spark, data_dir, "reviews").where(isnotnull("posted_at"))
    reviews_with_month = reviews.withColumn("month_start", month_start)
    centroids = saved_centroids(spark, data_dir)
    assignments = label_reviews(reviews_with_month, centroids, "month_start")

    def collect_cluster_map(metric_col: str) -> Column:
        return map_from_entries(collect_list(struct("cluster_id", metric_col)))

    def get_metric(map_col: str) -> Column:
        return zeroifnull(try_element_at(map_col, "cluster_id"))

    month_window = summary_window().orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    cluster_ids = lit(centroids.heads()["cluster_id"].tolist()).cast("array<bigint>")
    monthly_totals = (
        cluster_totals(assignments, ["month_start", "cluster_id"])
        .groupBy("month_start")
        .agg(
            F.sum("size").alias("n_docs"),
            collect_cluster_map("size").alias("sizes"),
            collect_cluster_map("error").alias("errors"),
        )
        .withColumns(
            {"follows": is_consecutive, "sizes_before": lag("sizes").over(month_window)}
        )
    )
    return monthly_totals.withColumn("cluster_id", explode(cluster_ids)).select(
        "month_start",
        "cluster_id",
        get_metric("sizes").alias("size"),
        (get_metric("sizes") / col("n_docs")).alias("share"),
        try_divide(get_metric("errors"), get_metric("sizes")).alias("mean_error"),
        when(col("follows"), get_metric("sizes") - get_metric("sizes_before")).alias(
            "size_change"
        ),
    )
