"""Validate user-submitted clustering requests, run the valid ones and write their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from themeloom.clustering.methods import RunConfig
from themeloom.operators.joins import lookup_join
from themeloom.runtime import map_concurrently, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.files import write_text_file
from themeloom.sources.reports import build_nested_report
from themeloom.sources.tables import read_table
from themeloom.vectors.features import Features

SUPPORTED_METHODS = ["W", "T", "K", "B"]
ARGUMENT_COLUMNS = ["method_code", "clusters", "iterations"]
OUTCOME_SCHEMA = (
    "method_code string, clusters int, iterations int, "
    "algorithm string, n_docs bigint, n_found bigint, wsse double"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a validation `status` and the parsed integer columns `clusters` and `iterations`.

    Values are not trimmed or case-folded. The status is the first of 'bad_method', 'bad_clusters'
    and 'bad_iterations' that applies, otherwise 'done'.
    """
    parsed = requests.withColumns(
        {
            "clusters": _parse_positive_int(col("n_clusters")),
            "iterations": _parse_positive_int(col("n_iterations")),
        }
    )
    is_supported_method = coalesce(
        col("method_code").isin(SUPPORTED_METHODS), lit(False)
    )
    status = (
        when(~is_supported_method, "bad_method")
        .when(isnull("clusters"), "bad_clusters")
        .when(isnull("iterations"), "bad_iterations")
        .otherwise("done")
    )
    return parsed.withColumn("status", status)


def _parse_positive_int(text: Column) -> Column:
    number = text.try_cast("int")
    return when(text.rlike(r"\A[0-9]+\z") & (number > 0), number)


def cluster_run_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every valid request on the corpus, and return each request's status and outcome.

    Writes `request_<id>_<method>.json` for each valid request. Features are reused across runs,
    and requests with identical arguments are deduplicated into one run.
    """
    output_folder = resolve_output_folder(spark, out_dir, "cluster_run_requests")
    requests = validate_requests(read_table(spark, data_dir, "run_requests"))
    valid_requests = requests.where(col("status") == "done")
    features = Features(load_corpus_documents(spark, data_dir))

    def run_and_write_reports(args: Row) -> tuple:
        config = RunConfig.of(*args)
        report = build_nested_report(
            config.cluster(features).summary(), config.algorithm
        )
        matching_requests = valid_requests.where(
            struct(*ARGUMENT_COLUMNS) == struct(*map(lit, args))
        )
        for (request_id,) in matching_requests.select("request_id").toLocalIterator():
            write_text_file(
                spark,
                f"{output_folder}/request_{request_id}_{config.letter}.json",
                report.json,
            )
        n_docs = sum(cluster["size"] for cluster in report.clusters)
        return (*args, report.algorithm, n_docs, len(report.clusters), report.WSSE)

    outcomes = map_concurrently(
        spark,
        run_and_write_reports,
        valid_requests.select(*ARGUMENT_COLUMNS).distinct().toLocalIterator(),
    )
    return lookup_join(
        requests, spark.createDataFrame(outcomes, OUTCOME_SCHEMA), ARGUMENT_COLUMNS
    ).select("request_id", "status", "algorithm", "n_docs", "n_found", "wsse")
