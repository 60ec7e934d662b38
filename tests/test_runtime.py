"""Tests that materialized DataFrames have bounded size estimates, keeping join planning cheap."""

from pyspark.sql.functions import lit

from tests.support import assert_rows_equal
from themeloom.runtime import UNKNOWN_SIZE, materialize


def estimated_size_bytes(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_size_estimate_stays_bounded_across_iterative_joins(spark):
    df = spark.range(3).withColumn("n", lit(1))
    for _ in range(8):
        doubled_df = df.join(df.toDF("id", "m"), "id").selectExpr("id", "n + m AS n")
        df = materialize(doubled_df)
        assert (
            estimated_size_bytes(df) <= UNKNOWN_SIZE and df.schema == doubled_df.schema
        )
    assert_rows_equal(df, [(0, 256), (1, 256), (2, 256)])


def test_materialize_preserves_size_estimate_of_small_dataframe(spark):
    assert estimated_size_bytes(materialize(spark.range(3))) == estimated_size_bytes(
        spark.range(3)
    )
