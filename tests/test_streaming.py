"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.made_up import COLUMNS
from tests.support import Tables, assert_rows_equal
from themeloom.sources import files, versioned
from themeloom.streaming import corpus, corpus_sql, learning, monitoring, monitoring_sql
from themeloom.streaming.runner import Pace


def cleaned_export(tables):
    rows = []
    for row in tables.rows("review_dump"):
        status, record = brute_force.parse_export_line(row["json_line"])
        if status == "ok" and len(words := brute_force.words(record["text"])) > 50:
            rows.append((row["line_no"], record["review_id"], " ".join(words)))
    return rows


def monthly_centroids(tables):
    changes = [row for row in tables.rows("review_updates") if not row["is_deleted"]]
    texts = brute_force.long_text_rows(changes, "change_id")
    counts = brute_force.counts({row["change_id"]: row["terms"] for row in texts})
    initial = tables.saved()
    terms = brute_force.build_vocabulary(counts, initial)
    matrix = brute_force.dense(counts, terms)
    months = np.array([datetime.strftime(row["received_at"], "%Y-%m") for row in texts])
    members = {
        cluster_id: [row]
        for cluster_id, row in zip(initial, brute_force.dense(initial, terms))
    }
    for month in np.unique(months):
        centroids = {
            cluster_id: np.mean(rows, axis=0) for cluster_id, rows in members.items()
        }
        batch = matrix[months == month]
        for row, label in zip(batch, brute_force.nearest(batch, centroids)[0]):
            members[label].append(row)
    return [
        (cluster_id, term, weight, len(rows) - 1)
        for cluster_id, rows in members.items()
        for term, weight in zip(terms, np.mean(rows, axis=0))
        if weight > 0
    ]


def sql_reference(query):
    return lambda tables: tables.sql(query)[1]


UPDATES_TABLE = "review_updates"
STREAMS = {
    corpus.stream_prepare_corpus: ("review_dump", cleaned_export),
    corpus.stream_idf: ("review_lines", sql_reference(corpus_sql.TERM_COUNTS_AND_IDF)),
    corpus.stream_vocabulary_drift: (
        UPDATES_TABLE,
        sql_reference(corpus_sql.WEEKLY_UNKNOWN_WORDS),
    ),
    monitoring.stream_cluster_assignment: (
        UPDATES_TABLE,
        sql_reference(monitoring_sql.CHANGE_LABELS),
    ),
    monitoring.stream_cluster_daily_stats: (
        UPDATES_TABLE,
        sql_reference(monitoring_sql.DAILY_CLUSTER_TOTALS),
    ),
    monitoring.stream_live_cluster_sizes: (
        UPDATES_TABLE,
        sql_reference(monitoring_sql.CURRENT_CLUSTER_TOTALS),
    ),
    learning.stream_kmeans: (UPDATES_TABLE, monthly_centroids),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def simulate_file_arrivals(source, input_dir, job, n_files, shuffled=False):
    """Copy the static tables, then write the job's input file by file, yielding after each."""
    input_name = STREAMS[job][0]
    (input_dir / f"{input_name}.parquet").mkdir(parents=True)
    for static_name in COLUMNS.keys() - {input_name}:
        pq.write_table(source.table(static_name), input_dir / f"{static_name}.parquet")
    table = source.table(input_name)
    row_order = np.random.default_rng(5).permutation(len(table))
    if job is learning.stream_kmeans and not shuffled:
        row_order = np.argsort(table["received_at"].to_numpy())
    for file_index, row_indices in enumerate(np.array_split(row_order, n_files)):
        staging_path = input_dir / f"{input_name}.parquet" / "_arriving"
        pq.write_table(table.take(row_indices), staging_path)
        os.utime(staging_path, (time.time() + file_index,) * 2)
        staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))
        yield Tables(input_dir)


@pytest.mark.parametrize("job", [corpus.stream_prepare_corpus, learning.stream_kmeans])
def test_single_batch_matches_brute_force(spark, all_tables, job):
    assert_rows_equal(job(spark, all_tables.dir), STREAMS[job][1](all_tables))


@parametrize_streams
def test_result_is_up_to_date_after_each_file_arrival(spark, odd, tmp_path, job):
    for tables in simulate_file_arrivals(odd, tmp_path / "in", job, n_files=3):
        assert_rows_equal(
            job(spark, tables.dir, f"{tmp_path}/out"), STREAMS[job][1](tables)
        )
    assert_rows_equal(job(spark, tables.dir, f"{tmp_path}/out"), STREAMS[job][1](odd))


@pytest.mark.exhaustive
@parametrize_streams
def test_single_run_processes_multiple_micro_batches(
    spark, odd, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    *_, tables = simulate_file_arrivals(odd, tmp_path / "in", job, n_files=5)
    result = job(spark, tables.dir, f"{tmp_path}/out", Pace(files_per_batch=1))
    assert (tmp_path / "out" / "progress" / "commits" / "4").exists()
    assert_rows_equal(result, STREAMS[job][1](odd))


def test_processing_time_trigger_runs_until_stopped(spark, odd, tmp_path):
    job = monitoring.stream_cluster_assignment
    arrivals = simulate_file_arrivals(odd, tmp_path / "in", job, n_files=2)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / "out" / "progress" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(job, spark, next(arrivals).dir, f"{tmp_path}/out", trigger)
        try:
            wait_for_batch(0)
            next(arrivals)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), STREAMS[job][1](odd))


@parametrize_streams
def test_exactly_once_despite_crash_after_each_write(
    spark, odd, tmp_path, monkeypatch, job
):
    def write_then_crash(*args):
        files.write_numbered(*args)
        raise InterruptedError("made-up crash")

    monkeypatch.setattr(versioned, "write_numbered", write_then_crash)
    monkeypatch.setattr(learning, "write_numbered", write_then_crash)
    for tables in simulate_file_arrivals(odd, tmp_path / "in", job, n_files=2):
        for n_crashes in itertools.count():
            try:
                result = job(spark, tables.dir, f"{tmp_path}/out")
                break
            except (InterruptedError, StreamingQueryException) as error:
                assert "made-up crash" in str(error) and n_crashes < 6
        assert n_crashes > 0
    assert_rows_equal(result, STREAMS[job][1](odd))


def test_invalid_export_lines_are_quarantined(spark, odd, tmp_path):
    corpus.stream_prepare_corpus(spark, odd.dir, str(tmp_path))
    expected = [
        (row["line_no"], status, row["json_line"])
        for row in odd.rows("review_dump")
        if (status := brute_force.parse_export_line(row["json_line"])[0]) != "ok"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("delta"), expected
    )


def test_stream_kmeans_rejects_late_rows_for_closed_month(spark, odd, tmp_path):
    job = learning.stream_kmeans
    *_, out_of_order = simulate_file_arrivals(
        odd, tmp_path / "in", job, n_files=2, shuffled=True
    )
    with pytest.raises(StreamingQueryException, match="came after those of"):
        job(spark, out_of_order.dir, f"{tmp_path}/out", Pace(files_per_batch=1))


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="review_dump"):
        corpus.stream_prepare_corpus(spark, str(tmp_path))
