"""Tests for model selection across cluster counts, seeds, features and methods."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_rows_equal
from themeloom.plans import selection


def test_wsse_by_k_matches_independent_runs(spark, tables):
    vectors = brute_force.tfidf(tables.line_docs())
    runs = {k: brute_force.kmeans(vectors, k) for k in (2, 5, 8, 12)}
    expected = [
        (k, r.wsse, len(r.sizes), r.sizes[0], r.sizes.count(1)) for k, r in runs.items()
    ]
    assert_rows_equal(selection.wsse_by_k(spark, tables.dir), expected)


def test_flags_best_seed_and_saves_its_centroids(spark, tables, tmp_path):
    vectors = brute_force.tfidf(tables.line_docs())
    runs = {
        seed: brute_force.kmeans(vectors, seed=seed)
        for seed in range(20181031, 20181035)
    }
    min_wsse = min(run.wsse for run in runs.values())
    best_seed = min(
        seed for seed, run in runs.items() if run.wsse <= min_wsse * (1 + 1e-9)
    )
    expected = [
        (seed, run.wsse, run.sizes, seed == best_seed) for seed, run in runs.items()
    ]
    assert_rows_equal(
        selection.kmeans_best_of_seeds(spark, tables.dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/centroids"), runs[best_seed].weights()
    )


def test_convergence_trace_covers_all_twenty_iterations(spark, tables):
    history = brute_force.kmeans(brute_force.counts(tables.line_docs())).history
    expected = [
        (
            i + 1,
            wsse,
            len(set(labels)),
            (labels != history[i - 1][0]).sum() if i else None,
        )
        for i, (labels, wsse) in enumerate(history)
    ]
    assert_rows_equal(selection.kmeans_convergence_trace(spark, tables.dir), expected)


def test_adjusted_rand_index_matches_pair_counting(spark, tables):
    docs = tables.line_docs()
    left = brute_force.kmeans(brute_force.counts(docs)).labels
    right = brute_force.kmeans(brute_force.tfidf(docs)).labels
    pair_indices = np.triu_indices(len(docs), 1)
    same_left, same_right = (
        np.equal.outer(labels, labels)[pair_indices] for labels in (left, right)
    )
    expected_index = same_left.mean() * same_right.mean()
    max_index = (same_left.mean() + same_right.mean()) / 2
    ari = ((same_left & same_right).mean() - expected_index) / (
        max_index - expected_index
    )
    expected = [
        (*label_pair, n, ari) for label_pair, n in Counter(zip(left, right)).items()
    ]
    assert_rows_equal(selection.feature_agreement(spark, tables.dir), expected)


@pytest.mark.parametrize("lines", [["a"], ["a", "a", "a"], ["a", "b", "c"]])
def test_adjusted_rand_index_defaults_to_one_when_undefined(spark, tmp_path, lines):
    tables = write_tables(tmp_path, {"review_lines": list(enumerate(lines))})
    rows = selection.feature_agreement(spark, tables.dir).collect()
    assert {row.adjusted_rand for row in rows} == {1}


def test_holdout_reviews_do_not_leak_into_training(spark, tables):
    splits = {"train": {}, "test": {}}
    for review in tables.long_reviews():
        if review["posted_at"]:
            split = "train" if review["posted_at"] < datetime(2023, 1, 1) else "test"
            splits[split][review["review_id"]] = review["terms"]
    run = brute_force.kmeans(brute_force.tfidf(splits["train"]))
    expected = []
    for split, docs in splits.items():
        matrix = brute_force.dense(
            brute_force.tfidf(docs, training=splits["train"]), run.terms
        )
        labels, sq_dists = brute_force.nearest(matrix, run.centres)
        for label, size in Counter(labels).items():
            expected.append((split, label, size, sq_dists[labels == label].mean()))
    assert_rows_equal(selection.kmeans_holdout_cost(spark, tables.dir), expected)


def test_both_clusterers_have_positive_explained_variance(spark, tables):
    rows = selection.compare_clusterers(spark, tables.dir).collect()
    vectors = brute_force.tfidf(tables.line_docs(), math.log10)
    matrix = brute_force.dense(vectors, brute_force.build_vocabulary(vectors))
    total_sse = brute_force.sum_squared_errors(matrix)
    assert len(rows) == 2 * len(vectors)
    for method in "KB":
        method_rows = [row for row in rows if row.method_code == method]
        labels = brute_force.align_labels(
            vectors, {row.line_id: row.cluster_id for row in method_rows}
        )
        wsse = brute_force.sum_squared_errors(matrix, labels)
        assert set(labels) <= set(range(8)) and wsse < total_sse
        assert_rows_equal(
            {row[3:] for row in method_rows}, [(total_sse, wsse, 1 - wsse / total_sse)]
        )
        assert (
            method == "B"
            or brute_force.stable_assignment_fraction(matrix, labels) >= 0.98
        )
