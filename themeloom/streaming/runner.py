"""Helpers for running file-based streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from themeloom.operators.cleaning import tokenize_long_texts
from themeloom.operators.joins import filter_by_ids
from themeloom.runtime import materialize
from themeloom.sources.versioned import VersionedTable, concatenated

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: maximum files per micro-batch, or None for all available files.
        interval: processing-time trigger interval, such as '5 minutes', to poll for new files
            until the query is stopped; or None to process the available files and return.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output_path: str,
    config: Pace,
    mode: str = "append",
) -> None:
    """Run the stream, calling `handler` with each micro-batch and its 1-based version.

    Spark logs a batch's files before running it, and replays an interrupted batch with the same
    version on restart. Writing to a `VersionedTable` makes the replay idempotent.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
        )
        .outputMode(mode)
        .option("checkpointLocation", f"{output_path}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_document_stream(
    changes: DataFrame,
    extra_cols: Mapping[str, Column],
    handler: BatchHandler,
    output_path: str,
    config: Pace,
) -> None:
    """Like `run_stream`, but process each change feed text of sufficient length exactly once.

    `handler` receives documents (doc_id, `extra_cols`, terms), where doc_id is the change ID.
    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Processed IDs are stored in the `seen_changes` table, and each batch reads only its own ID range.
    Unlike a streaming `dropDuplicates`, this also collapses bursts of duplicates before the shuffle.
    """
    spark = changes.sparkSession
    seen_changes = VersionedTable(
        spark, f"{output_path}/seen_changes", "change_id bigint", concatenated
    )

    def process_new_changes(batch_df: DataFrame, version: int) -> None:
        deduplicated = materialize(batch_df.dropDuplicates(["change_id"]))
        seen_ids = filter_by_ids(
            seen_changes.unfolded(before=version), deduplicated, "change_id"
        )
        new_changes = deduplicated.join(seen_ids, "change_id", "left_anti")
        seen_changes.append(version, new_changes)
        handler(
            tokenize_long_texts(new_changes).withColumnRenamed("change_id", "doc_id"),
            version,
        )

    upserts = changes.where(~col("is_deleted")).withColumns(dict(extra_cols))
    run_stream(
        upserts.select("change_id", *extra_cols, "text"),
        process_new_changes,
        output_path,
        config,
    )
