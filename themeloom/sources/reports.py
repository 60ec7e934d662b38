"""Build, write and read the nested JSON run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, to_json, zeroifnull

from themeloom.functions.arrays import collect_sorted
from themeloom.sources.files import write_text_file

REPORT_SCHEMA = (
    "algorithm string, WSSE double, "
    "clusters array<struct<id bigint, size bigint, error double, terms array<string>>>"
)


def build_nested_report(summary: DataFrame, algorithm: str) -> Row:
    """Aggregate per-cluster rows (cluster_id, size, error, terms, wsse) into one report row.

    The result has the `REPORT_SCHEMA` fields, plus the pretty-printed report in a `json` field.
    """
    clusters = summary.withColumnRenamed("cluster_id", "id")
    report = clusters.agg(
        lit(algorithm).alias("algorithm"),
        zeroifnull(F.max("wsse")).alias("WSSE"),
        collect_sorted("id", "size", "error", "terms").alias("clusters"),
    )
    json_text = concat(to_json(struct("*"), {"pretty": "true"}), lit("\n"))
    return report.withColumn("json", json_text).collect()[0]


def write_report(summary: DataFrame, algorithm: str, path: str) -> None:
    """Write the report from `build_nested_report` as a single JSON file."""
    write_text_file(
        summary.sparkSession, path, build_nested_report(summary, algorithm).json
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON reports at `path`, returning one row per file."""
    return spark.read.json(
        path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
