"""Input table schemas and readers, Parquet and text writers, and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, monotonically_increasing_id, when

from themeloom.operators.ranking import ROWS_PER_PARTITION
from themeloom.sources.files import reserve_output_path, exists

SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id bigint, business_id bigint, stars int, "
        "posted_at timestamp_ntz, text string, useful int, funny int, cool int"
    ),
    "review_archive": "review_id bigint, posted_at timestamp_ntz, text string",
    "review_lines": "line_id bigint, line string",
    "review_dump": "line_no bigint, json_line string",
    "review_updates": (
        "change_id bigint, review_id bigint, business_id bigint, is_deleted boolean, stars int, "
        "text string, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "businesses": "business_id bigint, business_name string, city string, categories array<string>",
    "line_pairs": "pair_id bigint, left_id bigint, right_id bigint",
    "review_vectors": "vector_id bigint, features array<double>",
    "saved_centroids": "cluster_id bigint, term string, weight double",
    "stop_words": "word string",
    "run_requests": "request_id bigint, method_code string, n_clusters string, n_iterations string",
}

TASKS_PER_SMALL_SPLIT = 8
MAX_SMALL_SPLITS = 64
BYTE_ORDER_MARK = "\ufeff"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files, oldest first; `files_per_batch=None` means no batch limit."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"there is no table {table_path(data_dir, name)}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame that reads it back."""
    reserve_output_path(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column to a directory of headerless UTF-8 text files.

    Readers strip a leading byte order mark (BOM), so an extra one is prepended to any file whose
    first line starts with that character.
    """
    reserve_output_path(lines.sparkSession, path)
    line = lines[0]
    is_first_line = monotonically_increasing_id() % ROWS_PER_PARTITION == 0
    bom = when(is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    writer = lines.select(concat_ws("", bom, line)).write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite").text(path)


def task_count(scan: DataFrame) -> int:
    """Return the target task count: one per input split, or more if cores would sit idle."""
    n_splits = max(scan.rdd.getNumPartitions(), 1)
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return max(n_splits, min(n_splits * TASKS_PER_SMALL_SPLIT, n_cores))


def is_small(scan: DataFrame) -> bool:
    """Return whether the partition count is within both the core count and `MAX_SMALL_SPLITS`."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.rdd.getNumPartitions() <= min(n_cores, MAX_SMALL_SPLITS)


def spread(df: DataFrame, *unique_key: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small table evenly, optionally by key; return a large table unchanged.

    Small tables often have fewer row groups than splits, and text is expensive to process for its
    size. For a stream, pass a batch `scan` of the same files to determine the size.
    """
    scan = df if scan is None else scan
    return df.repartition(task_count(scan), *unique_key) if is_small(scan) else df
