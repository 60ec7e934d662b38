"""Read and write fitted models as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, ln, log10

from themeloom.sources.tables import SCHEMAS, read_table, write_table
from themeloom.vectors.sums import VectorSums

VOCABULARY_SCHEMA = (
    "term string, n_docs bigint, df bigint, idf_ln double, idf_log10 double"
)
TREE_SCHEMA = "path string, is_mean boolean, term string, weight double"


def saved_centroids(spark: SparkSession, data_dir: str) -> VectorSums:
    """Read the user-provided centroids from the `saved_centroids` table."""
    return VectorSums.from_weights(read_table(spark, data_dir, "saved_centroids"))


def write_centroids(means: DataFrame, path: str) -> DataFrame:
    """Write centroids using the `saved_centroids` schema.

    An all-zero centroid has no terms and is stored as a single row with a null term.
    """
    return write_table(means.select("cluster_id", "term", "weight"), path)


def write_tfidf_model(
    centroids: VectorSums, frequencies: VectorSums, folder: str
) -> None:
    """Write centroids together with the vocabulary and IDF used to fit them."""
    write_centroids(centroids.means(), f"{folder}/centres")
    _write_vocabulary(frequencies, folder)


def read_tfidf_model(spark: SparkSession, folder: str) -> tuple[VectorSums, VectorSums]:
    """Read the centroids and document frequencies written by `write_tfidf_model`."""
    centroids = spark.read.schema(SCHEMAS["saved_centroids"]).parquet(
        f"{folder}/centres"
    )
    return VectorSums.from_weights(centroids), _read_vocabulary(spark, folder)


def write_tree_model(
    centroids: DataFrame, frequencies: VectorSums, folder: str
) -> None:
    """Write all centroids of a bisecting tree with the vocabulary and IDF used to fit it."""
    write_table(centroids, f"{folder}/tree")
    _write_vocabulary(frequencies, folder)


def read_tree_model(spark: SparkSession, folder: str) -> tuple[DataFrame, VectorSums]:
    """Read the centroids and document frequencies written by `write_tree_model`."""
    return spark.read.schema(TREE_SCHEMA).parquet(f"{folder}/tree"), _read_vocabulary(
        spark, folder
    )


def _write_vocabulary(frequencies: VectorSums, folder: str) -> None:
    idf_ratio = col("size") / col("total")
    vocabulary = (
        frequencies.means()
        .where(isnotnull("term"))
        .select(
            "term",
            col("size").alias("n_docs"),
            col("total").cast("long").alias("df"),
            ln(idf_ratio).alias("idf_ln"),
            log10(idf_ratio).alias("idf_log10"),
        )
    )
    write_table(vocabulary, f"{folder}/vocabulary")


def _read_vocabulary(spark: SparkSession, folder: str) -> VectorSums:
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
    totals = vocabulary.select(
        lit(0).cast("long").alias("cluster_id"),
        col("n_docs").alias("size"),
        "term",
        col("df").cast("double").alias("total"),
    )
    return VectorSums.from_totals(totals)
