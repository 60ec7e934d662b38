"""Online K-Means that updates centroids from the review stream, one month at a time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc

from themeloom.clustering.lloyd import average
from themeloom.runtime import resolve_output_folder
from themeloom.sources.files import (
    list_completed_numbers,
    numbered_path,
    write_numbered,
)
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import stream_table
from themeloom.streaming.runner import Pace, run_document_stream
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.sums import VectorSums


@dataclass(frozen=True)
class MonthlyModel:
    """Online K-Means state for the month being processed.

    Documents are assigned using the `at_month_start` centroids and accumulated into `current`, so
    the result does not depend on how a month is split into batches.
    """

    month: date | None
    at_month_start: VectorSums
    current: VectorSums

    def learn(self, month: date, counts: DocumentVectors) -> MonthlyModel:
        """Return a model updated with documents from its current month or a later one."""
        if self.month is not None and month < self.month:
            raise ValueError(
                f"rows received in {month:%Y-%m} came after those of {self.month:%Y-%m}; "
                "learn anew in another folder, from files in order or from all in one batch"
            )
        model = self
        if self.month is None or month > self.month:
            model = MonthlyModel(month, self.current, self.current)
        current = VectorSums.added(
            [model.current, average(counts, model.at_month_start)]
        )
        return MonthlyModel(model.month, model.at_month_start, current)

    def save(self, folder: str, version: int) -> None:
        """Save the model as a single table."""
        current_df = self.current.partials().withColumn("is_current", lit(True))
        month_start_df = self.at_month_start.partials().withColumn(
            "is_current", lit(False)
        )
        model_df = current_df.unionByName(month_start_df).withColumn(
            "month", lit(self.month).cast("date")
        )
        write_numbered(model_df, folder, "version", version)

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int) -> MonthlyModel:
        """Load a saved model version."""
        model_df = spark.read.parquet(numbered_path(folder, "version", version))
        return MonthlyModel(
            month=model_df.agg(F.max("month")).collect()[0][0],
            at_month_start=VectorSums.from_stored(model_df.where(~col("is_current"))),
            current=VectorSums.from_stored(model_df.where("is_current")),
        )


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(files_per_batch=None),
) -> DataFrame:
    """Update each saved centroid to the running mean of its assigned reviews in a single pass.

    Each saved centroid counts as one document. The `model` is saved after every batch. Batches must
    arrive in month order; otherwise the job fails rather than produce a different model. By default
    all available files are processed in one batch, so their order does not matter.
    """
    output_path = resolve_output_folder(spark, out_dir, "stream_kmeans")
    model_dir = f"{output_path}/model"
    saved_versions = list_completed_numbers(spark, model_dir, "version")
    if saved_versions:
        model = MonthlyModel.load(spark, model_dir, saved_versions[-1])
    else:
        initial_centroids = saved_centroids(spark, data_dir)
        model = MonthlyModel(None, initial_centroids, initial_centroids)

    def process_batch(docs: DataFrame, version: int) -> None:
        nonlocal model
        if version in saved_versions:
            return
        with DocumentVectors.of(docs).store().cached() as counts:
            for (month,) in sorted(
                counts.documents().select("month").distinct().collect()
            ):
                model = model.learn(month, counts.where("month", [month]))
        model.save(model_dir, version)

    changes = stream_table(spark, data_dir, "review_updates", pace.files_per_batch)
    extra_cols = {"month": trunc(col("received_at").cast("date"), "month")}
    run_document_stream(changes, extra_cols, process_batch, output_path, pace)
    centroids = model.current.means().where(isnotnull("term"))
    return centroids.select(
        "cluster_id", "term", "weight", (col("size") - 1).alias("n_docs")
    )
