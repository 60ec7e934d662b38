"""Conversion of the library's sparse vectors to Spark MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

SPARSE_VECTOR_TYPE = 0


def with_ml_features(vectors: DataFrame, values_col: str = "weights") -> DataFrame:
    """Add an MLlib vector column `features` built from `width`, `term_ids` and the `values_col` array."""
    vector_struct = struct(
        lit(SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        col("width").cast("int").alias("size"),
        col("term_ids").cast("array<int>").alias("indices"),
        col(values_col).cast("array<double>").alias("values"),
    )
    schema = StructType([*vectors.schema, StructField("features", VectorUDT())])
    # Spark cannot cast a struct to a vector, but both have the same Arrow representation.
    return vectors.withColumn("features", vector_struct).mapInArrow(
        lambda batches: batches, schema
    )
