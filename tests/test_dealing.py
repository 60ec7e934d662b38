"""Tests for jobs that repartition documents: partition sizes and partition-independent results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.made_up import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    counted_jobs,
    physical_plan,
    shuffled_rows,
)
from themeloom.functions.text import join_terms, split_terms
from themeloom.operators import dealing
from themeloom.operators.weighting import term_frequencies_by_group
from themeloom.plans import businesses, businesses_sql, vocabulary, vocabulary_sql

DOC_SCHEMA = "doc_id long, pool long, terms array<string>"
SMALL_TASK_SIZE = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TOKENS_PER_TASK", SMALL_TASK_SIZE)


def test_join_and_split_terms_round_trip(spark):
    term_lists = [
        None,
        [],
        [""],
        ["", ""],
        ["a", ""],
        ["", "a", "", "a"],
        ["a\t", "\n", "b\xa0😀"],
    ]
    df = spark.createDataFrame(
        list(enumerate(term_lists)), "id long, terms array<string>"
    )
    assert_rows_equal(
        df.select("id", split_terms(join_terms(col("terms")))), enumerate(term_lists)
    )


@pytest.mark.parametrize("n_docs", [400, 2000])
def test_salting_bounds_partition_size_for_hot_keys(spark, small_tasks, n_docs):
    rows = [(n, [-1, None, n // 8, n // 8][n % 4], ["a", "b"]) for n in range(n_docs)]
    salted_df = dealing.repartition_by_salted_key(
        spark.createDataFrame(rows, DOC_SCHEMA), "pool"
    )
    assignments = salted_df.select(
        "pool", "piece", spark_partition_id().alias("task")
    ).collect()

    assert len(assignments) == n_docs
    assert (
        2 * max(Counter(row.task for row in assignments).values())
        <= 2.5 * SMALL_TASK_SIZE
    )
    assert len(set(assignments)) == len({(row.pool, row.piece) for row in assignments})
    assert {row.pool for row in assignments if row.piece is not None} == {-1, None}


@pytest.mark.parametrize(
    "tokens_per_task", [8, dealing.TOKENS_PER_TASK], ids=["cut", "whole"]
)
def test_group_counts_handle_null_keys_duplicate_ids_and_empty_rows(
    spark, monkeypatch, tokens_per_task
):
    monkeypatch.setattr(dealing, "TOKENS_PER_TASK", tokens_per_task)
    rows = [
        (1, 7, ["a", "", "a"]),
        (1, 7, ["a", "", "a"]),
        (2, 7, [""]),
        (3, 7, None),
        (4, 8, []),
    ]
    rows += [(n, None, ["a"]) for n in range(5, 10)]
    counts, sizes = term_frequencies_by_group(
        spark.createDataFrame(rows, DOC_SCHEMA), "pool"
    )
    assert_rows_equal(counts, [(7, "a", 2, 2.0), (7, "", 3, 2.0), (None, "a", 5, 5.0)])
    assert_rows_equal(sizes, [(7, 3), (8, 1), (None, 5)])


def test_salting_preserves_business_top_terms(spark, odd, any_model_size, small_tasks):
    result = businesses.business_top_terms(spark, odd.dir)
    assert_matches_sql(result, odd, businesses_sql.TOP_TERMS_PER_BUSINESS)


def test_business_terms_are_aggregated_and_pruned_within_one_partition(spark, tmp_path):
    # Synthetic reviews with 100 distinct words each.
    texts = [" ".join(f"w{n % 50 + i}" for i in range(100)) for n in range(200)]
    reviews = [
        {"review_id": n, "business_id": n // 2, "text": texts[n]} for n in range(200)
    ]
    tables = write_tables(tmp_path, {"reviews": reviews})
    with counted_jobs(spark) as job_ids:
        result = businesses.business_top_terms(spark, tables.dir)
        assert_matches_sql(result, tables, businesses_sql.TOP_TERMS_PER_BUSINESS)
    n_business_terms = 100 * 101
    assert shuffled_rows(spark, job_ids) < n_business_terms / 3


@pytest.mark.parametrize("n_tasks", [10, 30])
def test_encoding_partition_count_scales_with_token_count(
    spark, tmp_path, any_model_size, small_tasks, n_tasks
):
    # Synthetic lines, sized so that ten fill one task.
    lines = [
        " ".join(f"w{n + i}" for i in range(SMALL_TASK_SIZE // 10))
        for n in range(10 * n_tasks)
    ]
    tables = write_tables(tmp_path, {"review_lines": list(enumerate(lines))})
    encoded = vocabulary.encoded_tokens(spark, tables.dir)
    plan = physical_plan(encoded)
    line_shuffle_pattern = (
        rf"Exchange hashpartitioning\(doc_id#\w+, {n_tasks}\).*\n.*array_join"
    )
    assert (
        len(re.findall(line_shuffle_pattern, plan))
        == plan.count("Generate posexplode")
        > 0
    )
    assert_matches_sql(encoded, tables, vocabulary_sql.ENCODED_LINES)


def test_broadcast_encoding_shuffles_lines_once(spark, odd, small_tasks):
    plan = physical_plan(vocabulary.encoded_tokens(spark, odd.dir))
    assert plan.count("Exchange hashpartitioning(doc_id") == 1


def test_encoding_handles_nulls_empty_lines_and_duplicate_ids(
    spark, tmp_path, any_model_size
):
    lines = [
        (1, "b a"),
        (1, "a b b"),
        (2, None),
        (3, ""),
        (4, "  "),
        (5, " a  b "),
        (None, "b"),
    ]
    encoded = vocabulary.encoded_tokens(
        spark, write_tables(tmp_path, {"review_lines": lines}).dir
    )
    expected = [
        (1, [1, 2, 1, 2, 2]),
        (2, []),
        (3, [0]),
        (4, []),
        (5, [0, 1, 0, 2]),
        (None, [2]),
    ]
    assert_rows_equal(encoded, expected)
