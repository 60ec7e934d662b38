"""Tests for blocks, vector sums and K-Means iterations with broadcast and sharded models."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, TaskContext

from tests import brute_force
from tests.made_up import generate_topic_text
from tests.support import (
    TINY_BROADCAST_LIMIT,
    assert_rows_equal,
    counted_jobs,
    physical_plan,
    result_bytes,
    setting,
)
from themeloom.clustering import lloyd, scoring, seeding
from themeloom.clustering.bisecting import fit_bisecting_tree
from themeloom.clustering.methods import fit_kmeans_random_init
from themeloom.clustering.scoring import assign
from themeloom.clustering.seeding import (
    Draw,
    init_random_centroids,
    init_parallel_centroids,
)
from themeloom.runtime import BROADCAST_LIMIT_KEY
from themeloom.vectors import packing, shards
from themeloom.vectors.block import Block
from themeloom.vectors.features import Features
from themeloom.vectors.sums import LocalSums, ShardedSums, compute_partial_sums

TERMS = ["", "a", "b", "é", "😀"]
DOC_SCHEMA = "doc_id bigint, terms array<string>"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TERMS), max_size=8), min_size=1, max_size=12))
def test_block_operations_match_dense_matrix(docs):
    heads = pa.record_batch({"doc_id": range(len(docs)), "corpus": [""] * len(docs)})
    divisors = np.arange(1.0, len(docs) + 1)
    factors = np.arange(5.0)
    counts = Block.from_lists(heads, pa.array(docs, pa.list_(pa.string())))
    scaled = counts.over(pa.array(TERMS)).scaled(divisors, factors)
    (decoded,) = packing.decode(map(pa.RecordBatch.from_pydict, packing.encode(scaled)))
    block = decoded.over(pa.array(TERMS))

    matrix = brute_force.dense(brute_force.counts(dict(enumerate(docs))), TERMS)
    matrix = matrix / divisors[:, None] * factors
    row_indices = np.arange(len(docs))[::-2]
    assert block.dense() == pytest.approx(matrix)
    assert block.sq_norms() == pytest.approx((matrix**2).sum(axis=1))
    assert block.dots(block.take(row_indices)) == pytest.approx(
        matrix[row_indices] @ matrix.T
    )


def test_encoding_round_trip_preserves_large_counts():
    heads = pa.record_batch({"doc_id": [1], "corpus": [""]})
    block = Block.from_lists(heads, pa.array([["a"] * 70_000 + ["b"]]))
    (decoded,) = packing.decode(map(pa.RecordBatch.from_pydict, packing.encode(block)))
    assert decoded.sq_norms().tolist() == [70_000**2 + 1]


def test_nearest_computes_distances_in_chunks(monkeypatch):
    heads = pa.record_batch({"size": [1] * 5})
    block = Block.from_lists(
        heads, pa.array([["a"], ["b"], ["b", "b"], [], ["a", "c"]])
    )
    centroids = block.with_heads(sq_total=block.sq_norms()).take(np.arange(2))
    monkeypatch.setattr(scoring, "MAX_DISTANCES_AT_ONCE", 1)
    centroid_indices, sq_dists = scoring.nearest(block, centroids)
    assert (centroid_indices.tolist(), sq_dists.tolist()) == (
        [0, 1, 1, 0, 0],
        [0, 0, 1, 1, 1],
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    return {
        doc_id: generate_topic_text(rng, doc_id, 15).split() for doc_id in range(90)
    }


def test_corpora_and_runs_fitted_together_are_independent(spark, docs, any_model_size):
    corpora = {
        "x": dict(list(docs.items())[:60]),
        "y": dict(list(docs.items())[60:]),
        "z": {0: []},
    }
    rows = [
        (*doc, name)
        for name, corpus_docs in corpora.items()
        for doc in corpus_docs.items()
    ]
    vectors = Features(
        spark.createDataFrame(rows, f"{DOC_SCHEMA}, corpus string")
    ).tfidf_ln
    init_configs = [Draw(2, 1), Draw(4, 2)]
    expected = [
        (name, run, *member)
        for name, corpus_docs in corpora.items()
        for run, config in enumerate(init_configs)
        for member in brute_force.kmeans(
            brute_force.tfidf(corpus_docs), config.n_clusters, config.seed, iterations=2
        ).members()
    ]
    members = assign(
        vectors, fit_kmeans_random_init(vectors, *init_configs, iterations=2)
    )
    assert_rows_equal(
        members.select("corpus", "run", "doc_id", "cluster_id", "sq_dist"), expected
    )


def test_results_do_not_depend_on_partitions_blocks_or_broadcasts(
    spark, docs, monkeypatch
):
    def run_clustering(n_partitions, expected_type):
        df = spark.createDataFrame(list(docs.items()), DOC_SCHEMA).repartition(
            n_partitions
        )
        vectors = Features(df).counts
        initial_centroids = init_parallel_centroids(vectors, Draw(3, 42))
        assert isinstance(initial_centroids, expected_type)
        leaves = fit_bisecting_tree(vectors, n_leaves=2, iterations=2, seed=42).leaves
        return initial_centroids.means().collect(), leaves.documents().collect()

    baseline = run_clustering(1, LocalSums)
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 100)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4),
        setting(spark, BROADCAST_LIMIT_KEY, TINY_BROADCAST_LIMIT),
    ):
        for actual, expected in zip(run_clustering(3, ShardedSums), baseline):
            assert_rows_equal(actual, expected)


def test_task_retries_and_cache_eviction_do_not_change_results(
    spark, docs, monkeypatch
):
    original_nearest = lloyd.nearest
    original_average = lloyd.average

    def fail_on_first_attempt(*args):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise ConnectionError("made-up loss of an executor")
        return original_nearest(*args)

    def clear_cache_then_average(*args):
        spark.catalog.clearCache()
        return original_average(*args)

    monkeypatch.setattr(lloyd, "nearest", fail_on_first_attempt)
    monkeypatch.setattr(lloyd, "average", clear_cache_then_average)
    vectors = Features(spark.createDataFrame(list(docs.items()), DOC_SCHEMA)).counts
    members = assign(vectors, fit_kmeans_random_init(vectors, Draw(3, 1), iterations=3))
    reference = brute_force.kmeans(brute_force.counts(docs), k=3, seed=1, iterations=3)
    assert_rows_equal(
        members.select("doc_id", "cluster_id", "sq_dist"), reference.members()
    )


def test_kmeans_with_many_partitions_matches_reference(spark, docs):
    df = spark.createDataFrame(list(docs.items()), DOC_SCHEMA).repartition(65)
    vectors = Features(df).counts
    centroids = fit_kmeans_random_init(vectors, Draw(3, 1), iterations=1)
    reference = brute_force.kmeans(brute_force.counts(docs), k=3, seed=1, iterations=1)
    assert_rows_equal(
        centroids.means().select("cluster_id", "term", "weight"), reference.weights()
    )


def test_sharded_iteration_has_bounded_job_count_and_destroys_broadcast(
    spark, docs, monkeypatch
):
    destroyed = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: destroyed.append(bc) or original_destroy(bc)
    )
    wide_docs = {
        id_: [*terms, *(f"own{id_}.{n}" for n in range(3))]
        for id_, terms in docs.items()
    }
    vectors = Features(
        spark.createDataFrame(list(wide_docs.items()), DOC_SCHEMA)
    ).counts
    with setting(spark, BROADCAST_LIMIT_KEY, 8000), vectors.cached() as cached:
        centroids = lloyd.average(
            cached, lloyd.average(cached, init_random_centroids(cached, [Draw(3, 1)]))
        )
        destroyed.clear()
        with counted_jobs(spark) as jobs:
            centroids = lloyd.average(cached, centroids)
            assert centroids.membership
    assert isinstance(centroids, ShardedSums) and len(jobs) <= 9 and len(destroyed) == 1
    reference = brute_force.kmeans(
        brute_force.counts(wide_docs), k=3, seed=1, iterations=3
    )
    assert_rows_equal(
        centroids.means().select("cluster_id", "term", "weight"), reference.weights()
    )


def test_parallel_init_uses_same_algorithm_for_large_k(spark, monkeypatch):
    candidate_counts = []
    original_spread_out = seeding.spread_out
    monkeypatch.setattr(
        seeding,
        "spread_out",
        lambda *args: candidate_counts.append(len(args[1]))
        or original_spread_out(*args),
    )
    rows = [(n, [f"a{n % 60}", f"b{n // 60}"]) for n in range(2400)] + [
        (-1, ["far"] * 99)
    ]
    centroids = init_parallel_centroids(
        Features(spark.createDataFrame(rows, DOC_SCHEMA)).counts, Draw(520, 42)
    )
    assert candidate_counts == [2081] and len(centroids.heads()) == 520
    assert centroids.means().where("term = 'far' AND weight = 99").count() == 1


def test_minibatch_read_uses_partition_pruning(spark, docs):
    vectors = Features(spark.createDataFrame(list(docs.items()), DOC_SCHEMA)).counts
    parts = vectors.store_parts(
        [lloyd.Sample(fraction, 1).of for fraction in (0.1, 0.0, 1.0)]
    )
    sampled_df, empty_df, full_df = (part.documents() for part in parts)
    assert 3 <= sampled_df.count() <= 18 and (empty_df.count(), full_df.count()) == (
        0,
        90,
    )
    assert "PartitionFilters: [isnotnull(part" in physical_plan(sampled_df)


def generate_wide_documents(spark, n_docs, n_tasks):
    """Generate documents over 3,000 terms so that every task sees most of the vocabulary."""
    rng = random.Random(5)
    docs = {
        id_: [f"w{rng.randrange(3000)}" for _ in range(300)] for id_ in range(n_docs)
    }
    df = spark.createDataFrame(list(docs.items()), DOC_SCHEMA).repartition(n_tasks)
    return docs, Features(df)


def test_iterations_keep_wide_centroids_on_executors(spark):
    docs, features = generate_wide_documents(spark, n_docs=400, n_tasks=4)
    initial_centroids = init_random_centroids(
        features.counts, [Draw(3, seed) for seed in range(4)]
    )
    with setting(spark, BROADCAST_LIMIT_KEY, 4_000_000), counted_jobs(spark) as jobs:
        centroids = lloyd.fit(features.counts, initial_centroids, iterations=2)
    assert result_bytes(spark, jobs) < 500_000
    reference = brute_force.kmeans(brute_force.counts(docs), k=3, seed=1, iterations=2)
    means = centroids.means().where("run = 1")
    assert_rows_equal(means.select("cluster_id", "term", "weight"), reference.weights())


def test_sharded_aggregation_and_lookup_match_single_block(monkeypatch):
    monkeypatch.setattr(shards, "WAITING_BYTES", 1)
    monkeypatch.setattr(shards, "COMBINED_CELLS", 6)
    heads = pa.record_batch({"doc_id": range(6), "corpus": [""] * 6})
    term_lists = [TERMS, ["a", "a"], [], ["é", ""], TERMS[1:], ["b"]]
    block = Block.from_lists(heads, pa.array(term_lists))
    labels = np.array([4, 1, 9, 4, 1, 4])
    partials = [
        pa.record_batch(compute_partial_sums(block.take([i]), labels[[i]]))
        for i in range(6)
    ]
    totals = list(shards.combine_partial_sums(partials))
    assert 1 < len(totals) < 6

    query_terms = pa.array(["", "a", "unknown", "😀"])
    blocks_by_shard = zip(*(shards.cut(total, 7) for total in totals))
    responses = [
        shards.build_response(
            shards.sum_blocks(blocks),
            shards.build_request(pa.array([""]), query_terms, indices),
        )
        for blocks, indices in zip(
            blocks_by_shard, shards.term_indices_by_shard(query_terms, 7)
        )
    ]
    sums = shards.merge_responses(responses, query_terms)
    assert (sums.head("cluster_id").tolist(), sums.head("size").tolist()) == (
        [1, 4, 9],
        [2, 3, 1],
    )
    assert sums.dense().tolist() == [[0, 3, 0, 1], [2, 1, 0, 1], [0, 0, 0, 0]]
