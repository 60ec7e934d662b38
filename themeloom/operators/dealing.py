"""Repartition documents so that task count, rather than task size, grows with the corpus."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, ceil, col, pmod, xxhash64

from themeloom.functions.text import join_terms, split_terms
from themeloom.operators.joins import MAX_HOT_KEYS
from themeloom.runtime import materialize

# A token takes about 100 bytes as a row in a sort or a hash table.
TOKENS_PER_TASK = 500_000
# Several salted groups can hash to the same partition, so each gets a fraction of a task's budget.
SALTS_PER_TASK = 8


def estimate_task_count(spark: SparkSession, n_tokens: int) -> int:
    """Return the number of tasks needed for `n_tokens` tokens, with at least one per core."""
    return max(
        math.ceil(n_tokens / TOKENS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def repartition_by_document(docs: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition documents by `doc_id`, so that grouping by it needs no further shuffle."""
    serialized = docs.withColumn("terms", join_terms(col("terms")))
    return serialized.repartition(n_tasks, "doc_id").withColumn(
        "terms", split_terms(col("terms"))
    )


def repartition_by_salted_key(docs: DataFrame, key: str) -> DataFrame:
    """Repartition documents by `key` and the salt `piece`, returning (key, piece, terms).

    Hot keys, including a null key, are salted; all others get a null `piece`. A key is salted only
    if it exceeds a fixed share of all tokens, which bounds the number of hot keys. The input is
    evaluated only once.
    """
    terms = col("terms")
    serialized_terms = join_terms(terms).alias("terms")
    materialized_docs = materialize(
        docs.select("doc_id", key, array_size(terms).alias("n"), serialized_terms)
    )
    key_sizes = materialize(
        materialized_docs.groupBy(col(key).alias("_pool")).agg(F.sum("n").alias("n"))
    )
    n_tokens = key_sizes.agg(F.sum("n")).collect()[0][0] or 0

    tokens_per_salt = TOKENS_PER_TASK / SALTS_PER_TASK
    hot_keys = key_sizes.where(col("n") > max(tokens_per_salt, n_tokens / MAX_HOT_KEYS))
    salt_counts = broadcast(
        hot_keys.select("_pool", ceil(col("n") / tokens_per_salt).alias("_pieces"))
    )
    return (
        materialized_docs.join(salt_counts, col(key).eqNullSafe(col("_pool")), "left")
        .select(key, pmod(xxhash64("doc_id"), col("_pieces")).alias("piece"), terms)
        .repartition(estimate_task_count(docs.sparkSession, n_tokens), key, "piece")
        .withColumn("terms", split_terms(terms))
    )
