"""Ranking, top-N and running totals without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize

GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 1 << 33
# Number of buckets per group in the first stage of a two-stage top-N.
TOP_N_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1 in `rank_col`.

    Each partition is limited to `n` rows per group before the final ranking, so a skewed group
    costs no more than a small one. Spark applies this optimization itself for small `n`.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_KEY)):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), *keys, "_task"
        )
    return rank_and_limit(df, *keys).drop("_task")


def top_per_large_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Like `top_per_group`, but for a few groups spanning any number of partitions, and any `n`.

    Small `n` uses a two-stage top-N so that no task receives rows from every partition. Large `n`
    uses range partitioning so that no task holds all of a group's top rows.
    """
    if n <= int(df.sparkSession.conf.get(GROUP_LIMIT_KEY)):
        bucketed = df.withColumn("_heat", spark_partition_id() % TOP_N_BUCKETS)
        candidates = top_per_group(bucketed, [*keys, "_heat"], order_by, n, rank_col)
        return top_per_group(candidates.drop("_heat"), keys, order_by, n, rank_col)
    return rank_within_groups(df, keys, order_by, rank_col).where(col(rank_col) <= n)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this distributes a group across tasks."""
    indexed = with_global_index(df, [*keys, *order_by], rank_col).withColumn(
        "_group", struct(lit(0), *keys)
    )
    offsets = materialize(
        indexed.groupBy("_group").agg(F.min(rank_col).alias("_first"))
    )
    ranked = lookup_join(indexed, offsets, ["_group"]).withColumn(
        rank_col, col(rank_col) - col("_first") + 1
    )
    return ranked.drop("_group", "_first")


def sample_sort_key(id_col: str, seed: Column) -> Column:
    """Return the sort key for deterministic sampling: the MD5 of '<seed>:<id>'."""
    return md5(concat_ws(":", seed, id_col))


def sample_ids(df: DataFrame, id_col: str, n: int, seed: int) -> list[int]:
    """Return the `n` ids with the smallest `sample_sort_key`, ordered by that key."""
    keyed = df.select(id_col, sample_sort_key(id_col, lit(str(seed))).alias("key"))
    sampled = top_per_large_group(keyed, [], ["key"], n, "place").select(
        "place", id_col
    )
    return [id_ for _, id_ in sorted(sampled.collect())]


def with_global_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    running: str | None = None,
) -> DataFrame:
    """Add a contiguous zero-based row index. `order_by` must define a total order.

    Rows are range-partitioned and sorted, and each partition is offset by the totals of the
    preceding ones. If `running` names a column, its inclusive cumulative sum is added as
    `running_<column>`.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(index_col, monotonically_increasing_id() % ROWS_PER_PARTITION)
    )
    partition_sum = F.sum(running or lit(0)).alias("amount")
    partition_totals = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rows"), partition_sum)
        .collect()
    )

    def get_partition_offset(metric: str) -> Column:
        by_partition = {row["_range"]: row[metric] for row in partition_totals}
        preceding_totals = (
            by_partition.get(i, 0) for i in range(max(by_partition, default=0))
        )
        return get(lit(list(accumulate(preceding_totals, initial=0))), col("_range"))

    if running:
        local_cumsum = F.sum(running).over(
            Window.partitionBy("_range").orderBy(index_col)
        )
        sorted_df = sorted_df.withColumn(
            f"running_{running}", local_cumsum + get_partition_offset("amount")
        )
    return sorted_df.withColumn(
        index_col, col(index_col) + get_partition_offset("rows")
    ).drop("_range")


def summary_window() -> WindowSpec:
    """Return an unpartitioned window for per-cluster or per-period summaries, never per-document rows."""
    return Window.partitionBy()
