"""Process the review change feed (inserts, updates, deletes), with late and duplicate events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from themeloom.runtime import materialize

# Versions of a review are ordered by these columns. Both are null for the original review, so
# any change supersedes it.
VERSION_COLUMNS = ["changed_at", "change_id"]
VERSION_SCHEMA = "review_id bigint, changed_at timestamp_ntz, change_id bigint"


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add null version columns to mark rows (review_id, ...) as initial versions."""
    return df.select(
        "review_id",
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("long").alias("change_id"),
        *[name for name in df.columns if name != "review_id"],
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per review. Partial aggregation prevents skew from hot keys."""
    value_cols = [name for name in versions.columns if name != "review_id"]
    latest = max_by(struct(*value_cols), struct(*VERSION_COLUMNS)).alias("newest")
    return versions.groupBy("review_id").agg(latest).select("review_id", "newest.*")


def get_latest_texts(changes: DataFrame) -> DataFrame:
    """Return the latest (review_id, changed_at, change_id, text) per review; null text if deleted."""
    text = when(~col("is_deleted"), col("text")).alias("text")
    return newest_versions(changes.select("review_id", *VERSION_COLUMNS, text))


def filter_newer_changes(
    changes: DataFrame, fetch_stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the `get_latest_texts` rows newer than the stored row, which is added as `previous`.

    `fetch_stored` returns the stored versions of the reviews in a DataFrame.
    """
    latest = materialize(get_latest_texts(changes))
    stored = newest_versions(fetch_stored(latest))
    previous = stored.select("review_id", struct("*").alias("previous"))
    previous_version = struct(*[f"previous.{name}" for name in VERSION_COLUMNS])
    return latest.join(previous, "review_id", "left").where(
        struct(*VERSION_COLUMNS) > previous_version
    )
