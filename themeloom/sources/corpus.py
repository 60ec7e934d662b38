"""Readers for a preprocessed corpus with one review per line, stored as Parquet or plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from themeloom.functions.text import line_terms
from themeloom.operators.joins import lookup_join
from themeloom.operators.ranking import with_global_index
from themeloom.sources.tables import SCHEMAS, spread, table_path


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, line), numbering lines from 0 across files in name order.

    The ids determine which reviews initialize a clustering, so they must not depend on how Spark
    splits the files. Each split is offset by the total line count of the preceding splits.
    """
    split_keys = ["file", "first_byte"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("first_byte"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    sizes = lines.groupBy(*split_keys).agg(
        F.min("row").alias("first_row"), count("*").alias("lines")
    )
    offsets = with_global_index(sizes, split_keys, "split_no", running="lines").select(
        *split_keys,
        (col("running_lines") - col("lines") - col("first_row")).alias("shift"),
    )
    line_id = col("row") + col("shift")
    return lookup_join(lines, offsets, split_keys).select(
        line_id.alias("line_id"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as (line_id, line): from Parquet if `path` ends in `.parquet`, else text."""
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["review_lines"]).parquet(str(path))
    return read_text_corpus(spark, str(path))


def lines_to_documents(lines: DataFrame) -> DataFrame:
    """Tokenize corpus lines into documents (doc_id, terms)."""
    return lines.select(
        col("line_id").alias("doc_id"), line_terms(col("line")).alias("terms")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus at `path` as documents; see `read_lines` for supported formats."""
    return lines_to_documents(spread(read_lines(spark, path), "line_id"))


def load_corpus_documents(
    spark: SparkSession, data_dir: str, corpus_path: str | None = None
) -> DataFrame:
    """Load documents from `corpus_path`, defaulting to the `review_lines` table."""
    return read_documents(spark, corpus_path or table_path(data_dir, "review_lines"))
