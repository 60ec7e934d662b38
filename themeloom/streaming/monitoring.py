"""Streaming jobs that assign reviews to the saved centroids and maintain cluster statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from themeloom.clustering.scoring import assign
from themeloom.operators.changes import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    with_initial_version,
    newest_versions,
    filter_newer_changes,
)
from themeloom.operators.cleaning import tokenize_review
from themeloom.plans.scoring import label_reviews
from themeloom.runtime import resolve_output_folder
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import read_table, stream_table
from themeloom.sources.versioned import VersionedTable, make_sum_merger
from themeloom.streaming.runner import Pace, run_stream, run_document_stream
from themeloom.vectors.documents import DocumentVectors

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
LABEL_TYPE = "struct<cluster_id bigint, sq_dist double>"
# Sum errors as decimals so that later retractions cancel exactly, without floating-point drift.
ERROR_DECIMAL_TYPE = "decimal(38, 14)"


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append the nearest saved centroid for each incoming review text to `labels`, exactly once."""
    output_path = resolve_output_folder(spark, out_dir, "stream_cluster_assignment")
    schema = "change_id bigint, review_id bigint, cluster_id bigint, sq_dist double"
    labels = VersionedTable(spark, f"{output_path}/labels", schema)
    centroids = saved_centroids(spark, data_dir)

    def process_batch(docs: DataFrame, version: int) -> None:
        assignments = assign(DocumentVectors.of(docs), centroids)
        labels.append(version, assignments.withColumnRenamed("doc_id", "change_id"))

    changes = stream_table(spark, data_dir, "review_updates", pace.files_per_batch)
    run_document_stream(
        changes, {"review_id": col("review_id")}, process_batch, output_path, pace
    )
    return labels.read()


def stream_cluster_daily_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a `daily` table of cluster sizes and errors by event date (`changed_at`).

    There is no watermark, so late-arriving records always update the totals for their event date.
    """
    output_path = resolve_output_folder(spark, out_dir, "stream_cluster_daily_stats")
    schema = (
        "changed_on date, cluster_id bigint, size bigint, error double, n_late bigint"
    )
    daily_stats = VersionedTable(
        spark,
        f"{output_path}/daily",
        schema,
        make_sum_merger("changed_on", "cluster_id"),
    )
    centroids = saved_centroids(spark, data_dir)

    def process_batch(docs: DataFrame, version: int) -> None:
        assignments = assign(DocumentVectors.of(docs), centroids)
        daily_stats.publish(
            version, assignments.withColumns({"size": lit(1), "error": col("sq_dist")})
        )

    is_late = col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD)
    extra_cols = {
        "changed_on": col("changed_at").cast("date"),
        "n_late": is_late.cast("long"),
    }
    changes = stream_table(spark, data_dir, "review_updates", pace.files_per_batch)
    run_document_stream(changes, extra_cols, process_batch, output_path, pace)
    return daily_stats.read()


def stream_live_cluster_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Keep the saved clusters' `totals` in sync with the latest text of every review.

    `memberships` holds each review's current label. Each applied change adds its new label to the
    totals and retracts the previous one, so a batch scores only its own texts and reads only the
    buckets containing its reviews.
    """
    output_path = resolve_output_folder(spark, out_dir, "stream_live_cluster_sizes")
    memberships = VersionedTable(
        spark,
        f"{output_path}/memberships",
        f"{VERSION_SCHEMA}, label {LABEL_TYPE}, label_before {LABEL_TYPE}",
        newest_versions,
        key="review_id",
    )
    schema = f"cluster_id bigint, size bigint, error {ERROR_DECIMAL_TYPE}"
    totals = VersionedTable(
        spark, f"{output_path}/totals", schema, make_sum_merger("cluster_id")
    )
    centroids = saved_centroids(spark, data_dir)
    label = struct("cluster_id", "sq_dist")

    if not totals.versions():
        assignments = label_reviews(
            read_table(spark, data_dir, "reviews"), centroids
        ).withColumns(
            {"review_id": col("doc_id"), "label": label, "label_before": lit(None)}
        )
        memberships.initialize(with_initial_version(assignments))
        all_clusters = read_table(spark, data_dir, "saved_centroids").select(
            "cluster_id", lit(0).alias("size"), lit(0.0).alias("error")
        )
        totals.publish(
            0, all_clusters.unionByName(_compute_cluster_deltas(memberships.read()))
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        newer_changes = filter_newer_changes(
            batch_df, partial(memberships.matching, before=version)
        ).select(
            col("review_id").alias("doc_id"),
            *VERSION_COLUMNS,
            col("previous.label").alias("label_before"),
            tokenize_review(col("text")).alias("terms"),
        )
        docs = newer_changes.withColumn("remains", isnotnull("terms"))
        relabelled = assign(DocumentVectors.of(docs), centroids).withColumns(
            {"review_id": col("doc_id"), "label": when(col("remains"), label)}
        )
        totals.publish(
            version, _compute_cluster_deltas(memberships.append(version, relabelled))
        )

    changes = stream_table(spark, data_dir, "review_updates", pace.files_per_batch)
    run_stream(changes, process_batch, output_path, pace)
    return totals.read().withColumn("error", col("error").cast("double"))


def _compute_cluster_deltas(memberships: DataFrame) -> DataFrame:
    """Return (cluster_id, size, error) deltas: positive for new labels, negative for old ones."""

    def select_deltas(label_col: str, sign: int) -> DataFrame:
        return memberships.where(isnotnull(label_col)).select(
            f"{label_col}.cluster_id",
            lit(sign).alias("size"),
            (sign * col(f"{label_col}.sq_dist")).alias("error"),
        )

    return select_deltas("label", 1).unionByName(select_deltas("label_before", -1))
