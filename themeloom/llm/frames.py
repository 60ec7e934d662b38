"""Shared DataFrame helpers for batch UDFs, join keys, sampling and labels."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from themeloom.llm.ragged import chunk_slices
from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize

# Fixed overhead added to each row's size, so empty rows also count toward the chunk limit.
ROW_OVERHEAD = 64
SAMPLE_RESOLUTION = 1 << 52
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary value."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def text_key(text: Column | str) -> Column:
    """Return the fingerprint of the sanitized text. The result is never null."""
    return fingerprint(sanitize_text(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def settle_worker() -> None:
    """Freeze the worker's existing objects so GC does not rescan libraries after each task."""
    if not gc.get_freeze_count():
        gc.freeze()


def make_batch_udf(
    batch_fn: Callable[[pa.Array], Mapping], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a string or array column to structs.

    `batch_fn` takes a chunk of the column and returns the fields of `schema` by name.
    """
    configure_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            sizes = length_fn(batch).fill_null(0).to_numpy() + ROW_OVERHEAD
            for chunk in chunk_slices(sizes):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()


def beside(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, count_col: str
) -> DataFrame:
    """Pack `df` into the struct `row` and left join `lookup_df`, whose first column is the join key.

    Packing avoids column name collisions. `count_col` names the lookup column holding the row
    count per key, which is used to avoid shuffling hot keys.
    """
    key_col = lookup_df.columns[0]
    return lookup_join(
        df.select(struct("*").alias("row"), join_key.alias(key_col)),
        lookup_df,
        [key_col],
        count_col,
    )


def unpack_row(packed: DataFrame, name: str, value: Column) -> DataFrame:
    """Expand the struct `row` into columns, adding or replacing the column `name` with `value`."""
    return packed.select(col("row").withField(f"`{name}`", value).alias("row")).select(
        "row.*"
    )


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(SAMPLE_RESOLUTION)) / SAMPLE_RESOLUTION


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `labels` on `doc_id`, keeping only rows with a `label` of 0 or 1.

    Labels are deduplicated. Null and conflicting labels are dropped.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .drop("highest")
    )
    return lookup_join(df, materialize(valid_labels), ["doc_id"]).where(
        col("label").isNotNull()
    )
