"""Join helpers with size-based broadcasting and skew handling."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from themeloom.runtime import get_broadcast_limit, materialize

SLOT_BYTES = 8
MAX_HOT_KEYS = 100_000
MIN_FACTS_PER_SALT = 1000


def estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's uncompressed size as one fixed-width slot plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value).cast("long") * SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return lit(SLOT_BYTES)
    return zeroifnull(payload_bytes).cast("long") + SLOT_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row of `df`."""
    return sum(
        estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of `df`. This runs a full scan, so `df` should be cheap to recompute."""
    return df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the broadcast limit."""
    return measure_size_bytes(df) <= get_broadcast_limit(df.sparkSession)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` fits, otherwise a sort-merge join. Assumes no key skew."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    demand: str | None = None,
) -> DataFrame:
    """Left-join `facts` to `lookup_df`, which has one row per key, handling skewed join keys.

    The lookup table is broadcast if it fits the broadcast limit. Otherwise only its hot rows are
    broadcast: those whose share of the fact rows is at least their share of the limit, which
    guarantees that they fit. Only fact rows with the remaining, cold keys are shuffled. This path
    scans `facts` at least twice, so pass expensive inputs, such as the result of another lookup
    join, through `materialize_for_lookup`.

    `demand` names a column of `lookup_df` that is proportional to the fact rows per key, such as a
    document frequency. If omitted, the row counts are computed from `facts`.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df), keys, "left")

    if demand:
        lookup_with_demand = lookup_df.withColumn("_demand", col(demand))
    else:
        key_counts = facts.groupBy(*keys).agg(count("*").alias("_demand"))
        lookup_with_demand = materialize(
            key_counts.join(lookup_df.hint("merge"), keys, "left")
        )
    total_demand = lookup_with_demand.agg(F.sum("_demand")).collect()[0][0] or 1
    is_hot = col("_demand") / total_demand * get_broadcast_limit(
        facts.sparkSession
    ) >= estimate_row_bytes(lookup_df)

    hot_joined = facts.join(broadcast(lookup_with_demand.where(is_hot)), keys, "left")
    is_resolved = reduce(operator.or_, map(isnull, keys), col("_demand").isNotNull())
    cold_lookup = lookup_with_demand.where(~is_hot).drop("_demand").hint("merge")
    cold_joined = (
        hot_joined.where(~is_resolved)
        .select(*facts.columns)
        .join(cold_lookup, keys, "left")
    )
    return hot_joined.where(is_resolved).drop("_demand").unionByName(cold_joined)


def materialize_for_lookup(facts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize `facts` if a `lookup_join` with `lookup_df` would scan it more than once."""
    return facts if fits_broadcast(lookup_df) else materialize(facts)


def salted_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    min_facts_per_salt: int = MIN_FACTS_PER_SALT,
) -> DataFrame:
    """Left-join narrow `facts` to a wide `lookup_df` (one row per key) without broadcasting it.

    Fact rows with a hot key are salted by hashing the `spread_by` column into as many buckets as
    needed, and the matching lookup row is replicated once per salt. The target bucket size is at
    least a fixed fraction of all fact rows, which bounds the number of hot keys.
    """
    rows_per_salt = max(min_facts_per_salt, math.ceil(facts.count() / MAX_HOT_KEYS))
    required_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    hot_keys = (
        facts.groupBy(col(key).alias("_hot"))
        .agg(required_salts)
        .where(col("_salts") > 1)
    )
    hot_keys = broadcast(materialize(hot_keys))
    matches_hot_key = col(key).eqNullSafe(col("_hot"))
    n_salts = coalesce("_salts", lit(1))

    salted_facts = facts.join(hot_keys, matches_hot_key, "left").select(
        *facts.columns, pmod(xxhash64(spread_by), n_salts).alias("_salt")
    )
    replicated_lookup = lookup_df.join(hot_keys, matches_hot_key, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [key, "_salt"], "left"
    ).drop("_salt")


def filter_by_ids(table: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored `table` to the rows whose numeric `key` appears in `ids_df`.

    The id range is pushed down to the scan so that files outside it are skipped. The table is not
    shuffled as long as the ids fit the broadcast limit.
    """
    min_id, max_id, n_ids = ids_df.agg(F.min(key), F.max(key), count(key)).collect()[0]
    ids = ids_df.select(key)
    can_broadcast = n_ids * SLOT_BYTES <= get_broadcast_limit(table.sparkSession)
    hinted_ids = broadcast(ids) if can_broadcast else ids.hint("merge")
    return table.where(col(key).between(min_id, max_id)).join(
        hinted_ids, key, "left_semi"
    )
