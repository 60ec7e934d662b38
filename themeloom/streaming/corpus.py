"""Streaming jobs for corpus preparation, IDF and vocabulary drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    ln,
    trunc,
)

from themeloom.operators.cleaning import tokenize_long_texts, normalize_stop_words
from themeloom.operators.exports import checked_lines
from themeloom.operators.vocabulary import term_totals
from themeloom.operators.weighting import (
    term_counts_by_group,
    term_counts_with_sentinel,
)
from themeloom.runtime import cached, materialize, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents, lines_to_documents
from themeloom.sources.tables import read_table, spread, stream_table
from themeloom.sources.versioned import VersionedTable, concatenated, make_sum_merger
from themeloom.streaming.runner import Pace, run_stream, run_document_stream


def stream_prepare_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Clean incoming export files into `corpus` and route invalid lines to `quarantine`."""
    output_path = resolve_output_folder(spark, out_dir, "stream_prepare_corpus")
    corpus = VersionedTable(
        spark, f"{output_path}/corpus", "line_no bigint, review_id bigint, line string"
    )
    quarantine = VersionedTable(
        spark,
        f"{output_path}/quarantine",
        "line_no bigint, status string, json_line string",
    )

    def process_batch(lines: DataFrame, version: int) -> None:
        is_valid = col("status") == "ok"
        line = concat_ws(" ", "terms").alias("line")
        with cached(checked_lines(spread(lines, "line_no"))) as checked:
            valid = tokenize_long_texts(checked.where(is_valid))
            invalid = checked.where(~is_valid)
            corpus.append(version, valid.select("line_no", "review_id", line))
            quarantine.append(version, invalid.select("line_no", "status", "json_line"))

    export_stream = stream_table(spark, data_dir, "review_dump", pace.files_per_batch)
    run_stream(export_stream, process_batch, output_path, pace)
    return corpus.read()


def stream_idf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update `term_counts` from incoming corpus lines and return the counts with their IDF.

    Spark's state store holds the running counts, and each batch writes only the terms it updated.
    IDF is computed at read time because every new line changes it for all terms.
    """
    output_path = resolve_output_folder(spark, out_dir, "stream_idf")
    schema = "term string, n bigint, df bigint, first_line_id bigint"
    table = VersionedTable(
        spark, f"{output_path}/term_counts", schema, _merge_latest_counts
    )

    lines = stream_table(spark, data_dir, "review_lines", pace.files_per_batch)
    lines = spread(lines, "line_id", scan=read_table(spark, data_dir, "review_lines"))
    by_term = term_counts_with_sentinel(lines_to_documents(lines)).groupBy("term")
    running_counts = by_term.agg(
        F.sum("n").alias("n"),
        count("*").alias("df"),
        F.min("doc_id").alias("first_line_id"),
    )

    def process_batch(updated_counts: DataFrame, version: int) -> None:
        if table.has(version):
            # Evaluate the batch even though it is already written, or the state store won't advance.
            updated_counts.write.format("noop").mode("append").save()
        table.append(
            version, updated_counts.coalesce(spark.sparkContext.defaultParallelism)
        )

    run_stream(running_counts, process_batch, output_path, pace, mode="update")
    counts = table.read()
    n_docs = counts.where(isnull("term")).agg(F.max("df")).collect()[0][0]
    return counts.where(isnotnull("term")).withColumn(
        "idf", ln(lit(n_docs) / col("df"))
    )


def _merge_latest_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.max("n").alias("n"),
        F.max("df").alias("df"),
        F.min("first_line_id").alias("first_line_id"),
    )


def stream_vocabulary_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain `weekly` counts of out-of-vocabulary (OOV) words, relative to the training corpus.

    Stop words are ignored. Late-arriving reviews count toward the week they were written, and
    duplicates are counted once.
    """
    output_path = resolve_output_folder(spark, out_dir, "stream_vocabulary_drift")
    vocabulary = VersionedTable(
        spark, f"{output_path}/training_vocabulary", "term string", key="term"
    )
    vocabulary.initialize(
        term_totals(load_corpus_documents(spark, data_dir)).select("term")
    )
    stop_words = normalize_stop_words(read_table(spark, data_dir, "stop_words"))
    oov_terms = VersionedTable(
        spark,
        f"{output_path}/unknown_terms",
        "week_start date, term string",
        concatenated,
    )
    weekly_stats = VersionedTable(
        spark,
        f"{output_path}/weekly",
        "week_start date, n_docs bigint, n_words bigint, n_unknown bigint, n_unknown_terms bigint",
        make_sum_merger("week_start"),
    )

    def process_batch(docs: DataFrame, version: int) -> None:
        term_counts, doc_counts = term_counts_by_group(docs, "week_start")
        filtered_counts = term_counts.join(stop_words, "term", "left_anti")
        known_terms = vocabulary.matching(term_counts).hint("merge")
        oov_counts = materialize(filtered_counts.join(known_terms, "term", "left_anti"))
        join_keys = ["week_start", "term"]
        min_week = doc_counts.agg(F.min("week_start")).collect()[0][0]
        seen_oov = oov_terms.unfolded(before=version).where(
            col("week_start") >= min_week
        )
        new_oov = oov_terms.append(
            version, oov_counts.select(join_keys).join(seen_oov, join_keys, "left_anti")
        )

        increments = doc_counts
        for metric_df in (
            filtered_counts.select("week_start", col("n").alias("n_words")),
            oov_counts.select("week_start", col("n").alias("n_unknown")),
            new_oov.select("week_start", lit(1).alias("n_unknown_terms")),
        ):
            increments = increments.unionByName(metric_df, allowMissingColumns=True)
        weekly_stats.publish(version, increments.fillna(0))

    extra_cols = {"week_start": trunc(col("changed_at").cast("date"), "week")}
    changes = stream_table(spark, data_dir, "review_updates", pace.files_per_batch)
    run_document_stream(changes, extra_cols, process_batch, output_path, pace)
    return weekly_stats.read()
