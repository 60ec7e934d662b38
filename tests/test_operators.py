"""Tests for join and ranking operators: correctness on skewed input and physical plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from tests.support import assert_rows_equal, physical_plan, setting
from themeloom import runtime
from themeloom.operators.joins import (
    lookup_join,
    measure_size_bytes,
    filter_by_ids,
    salted_lookup_join,
)
from themeloom.operators.ranking import (
    top_per_large_group,
    with_global_index,
    top_per_group,
)
from themeloom.plans import (
    businesses,
    features,
    pairs,
    vocabulary,
)

N_FACTS = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 25% key 0, 25% null keys and 25% a single unmatched key."""
    bucket = col("id") % 4
    key = when(bucket == 0, 0).when(bucket == 1, -7).when(bucket == 2, col("id"))
    return spark.range(N_FACTS).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(N_FACTS).select(
        col("id").alias("key"), F.hex("id").alias("value")
    )


@pytest.fixture
def fixed_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_measure_size_bytes_includes_nested_values(spark):
    schema = "number int, text string, texts array<string>, nothing string"
    df = spark.createDataFrame([(1, "é", ["abc", None], None)], schema)
    assert measure_size_bytes(df) == 8 + (8 + 2) + (8 + (8 + 3) + 8) + 8
    assert measure_size_bytes(df.limit(0)) == 0


def test_large_tables_are_joined_without_skew(
    spark, facts, table, fixed_partitions, monkeypatch
):
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    with setting(spark, runtime.BROADCAST_LIMIT_KEY, 1000):
        joined_df = lookup_join(facts, table, ["key"])
    assert_rows_equal(joined_df, facts.join(table, "key", "left").collect())
    assert max_partition_rows(runtime.materialize(joined_df)) <= N_FACTS / 4
    assert [
        measure_size_bytes(df.select(*table.columns)) <= 1000 for df in broadcast_dfs
    ] == [True]


def test_hot_keys_are_salted_across_partitions(facts, table, fixed_partitions):
    joined_df = salted_lookup_join(
        facts, table, "key", spread_by="id", min_facts_per_salt=20
    )
    assert_rows_equal(joined_df, facts.join(table, "key", "left").collect())
    assert max_partition_rows(runtime.materialize(joined_df)) <= N_FACTS / 3


def test_filter_by_ids_pushes_down_range_predicate(
    spark, table, tmp_path, any_model_size
):
    table.write.parquet(f"{tmp_path}/table")
    ids_df = spark.range(100, 400, 3).toDF("key")
    filtered_df = filter_by_ids(spark.read.parquet(f"{tmp_path}/table"), ids_df, "key")
    assert_rows_equal(filtered_df.select("key"), ids_df.collect())
    assert "GreaterThanOrEqual(key,100), LessThanOrEqual(key,397)" in physical_plan(
        filtered_df
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_per_group_applies_partial_limit_before_final_ranking(spark, count):
    df = spark.range(N_FACTS).withColumn("odd", col("id") % 2)
    top_df = top_per_group(df, ["odd"], ["id"], count, "place")
    partial_limit_pattern = (
        r"WindowGroupLimit .* Partial|hashpartitioning\(odd#\w+, _task"
    )
    assert re.search(partial_limit_pattern, physical_plan(top_df))
    assert_rows_equal(top_df, [(n, n % 2, n // 2 + 1) for n in range(2 * count)])


@pytest.mark.parametrize("count", [3, 1200, 2**31 - 1])
def test_top_per_large_group_uses_window_only_for_small_limits(spark, count):
    df = spark.range(N_FACTS).withColumn("odd", nullif(col("id") % 2, lit(0)))
    top_df = top_per_large_group(df, ["odd"], ["id"], count, "place").select(
        "id", "place"
    )
    assert (
        ("_heat" in physical_plan(top_df))
        == ("Window" in physical_plan(top_df))
        == (count == 3)
    )
    assert_rows_equal(top_df, [(n, n // 2 + 1) for n in range(min(2 * count, N_FACTS))])


def test_global_index_is_contiguous_across_partitions(spark, fixed_partitions):
    result = with_global_index(
        spark.range(1000).repartition(3), [desc("id")], "place", running="id"
    )
    assert "SinglePartition" not in physical_plan(result)
    assert_rows_equal(result, [(n, 999 - n, sum(range(n, 1000))) for n in range(1000)])


def test_tfidf_on_large_corpus_does_not_shuffle_documents(spark, sample):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        assert " Exchange " not in physical_plan(
            features.tfidf_features(spark, sample.dir)
        )


@pytest.mark.parametrize("job", [features.tfidf_l2, features.doc_top_terms])
def test_weights_are_shuffled_by_document_once(spark, odd, any_model_size, job):
    plan = physical_plan(job(spark, odd.dir))
    assert len(re.findall(r"Exchange hashpartitioning\((?:doc|line)_id", plan)) == 1


@pytest.mark.parametrize(
    "job", [features.frozen_idf_features, businesses.business_top_terms]
)
def test_large_lookups_do_not_recompute_upstream_stages(
    spark, odd, any_model_size, job
):
    plan = physical_plan(job(spark, odd.dir))
    assert plan.count("regexp_replace(") <= 1 and plan.count("Scan ") <= 5


def test_vocabulary_sketch_does_not_sort_texts(spark, sample):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        plan = physical_plan(vocabulary.approx_vocabulary_size(spark, sample.dir))
    assert not re.search(r"first\(text|RoundRobin", plan)


def test_unreferenced_lines_are_filtered_before_shuffle(spark, sample):
    plan = physical_plan(pairs.pair_sq_distances(spark, sample.dir))
    assert re.search(r"LeftSemi.*\n.*Filter.*\n.*FileScan parquet \[line_id", plan)
    assert plan.count("Sort [pair_id") == 1


def test_output_folder_defaults_to_configured_path(spark, tmp_path):
    with setting(spark, runtime.OUTPUT_FOLDER_KEY, tmp_path):
        assert runtime.resolve_output_folder(spark, None, "job") == f"{tmp_path}/job"
        assert runtime.resolve_output_folder(spark, "elsewhere/", "job") == "elsewhere"


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_cache_unpersists_only_on_outermost_exit(spark):
    df = spark.range(3)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
