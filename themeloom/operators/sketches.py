"""Aggregation of fixed-size data sketches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

MERGE_GROUPS = 256


def aggregate_sketches(
    df: DataFrame, key: str, sketch_agg: Column, merge_fn: Callable[[Column], Column]
) -> DataFrame:
    """Compute a `sketch` and the exact row count `n` for each `key`.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    return (
        df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(key, "merge_group")
        .agg(count("*").alias("n"), sketch_agg.alias("sketch"))
        .groupBy(key)
        .agg(F.sum("n").alias("n"), merge_fn(col("sketch")).alias("sketch"))
    )
