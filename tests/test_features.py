"""Tests for TF-IDF features, dimensionality reduction and vocabulary sketches."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_rows_equal
from themeloom.operators.mllib import with_ml_features
from themeloom.plans import features, pairs, vocabulary


def test_tfidf_features_from_text_corpus_writes_idf_table(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("aa bb aa\naa\n")
    df = features.tfidf_features(
        spark, "", str(tmp_path), corpus=str(tmp_path / "corpus.txt")
    )
    ln2 = math.log(2)
    first_line = [(0, "aa", 2, 1.0, 0.0, 0.0), (0, "bb", 1, 0.5, ln2, ln2 / 2)]
    assert_rows_equal(df, [*first_line, (1, "aa", 1, 1.0, 0.0, 0.0)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/idf"), [("aa", 2, 2, 0.0), ("bb", 2, 1, ln2)]
    )


def test_stored_vectors_can_be_clustered_by_mllib(spark, odd):
    df = with_ml_features(features.tfidf_log10_vectors(spark, odd.dir))
    vectors = brute_force.tfidf(odd.line_docs(), math.log10)
    matrix = brute_force.dense(vectors, brute_force.build_vocabulary(vectors))
    dense_rows = [(row.line_id, row.features.toArray()) for row in df.collect()]
    assert_rows_equal(dense_rows, zip(vectors, matrix))
    model = KMeans(k=3, seed=42).fit(df)
    sq_dists = brute_force.nearest(matrix, dict(enumerate(model.clusterCenters())))[1]
    assert model.summary.trainingCost == pytest.approx(sq_dists.sum())


def test_hashed_tfidf_merges_colliding_terms(spark, tables):
    for n_buckets in (7, 65536):
        docs = {
            line_id: [zlib.crc32(term.encode()) % n_buckets for term in terms]
            for line_id, terms in tables.line_docs().items()
        }
        counts = brute_force.counts(docs)
        expected = [
            (line_id, bucket, counts[line_id][bucket], weight)
            for line_id, vector in brute_force.tfidf(docs).items()
            for bucket, weight in vector.items()
        ]
        assert_rows_equal(features.hashed_tfidf(spark, tables.dir, n_buckets), expected)


def test_pca_matches_numpy_svd(spark, all_tables):
    docs = all_tables.line_docs()
    _, matrix = brute_force.top_terms_tfidf(docs, 200)
    centred = matrix - matrix.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:8]
    ]
    expected = zip(docs, centred @ np.transpose(axes))
    assert_rows_equal(
        features.tfidf_principal_components(spark, all_tables.dir), expected, 1e-8
    )


def test_pca_zero_pads_components_for_small_vocabulary(spark, tmp_path):
    tables = write_tables(tmp_path, {"review_lines": [(1, "a"), (2, "  ")]})
    half_idf = math.log10(2) / 2
    expected = [(1, [half_idf] + [0.0] * 7), (2, [-half_idf] + [0.0] * 7)]
    assert_rows_equal(features.tfidf_principal_components(spark, tables.dir), expected)


def test_projected_distances_approximate_exact_distances(spark, tables, tmp_path):
    vectors = brute_force.tfidf(tables.line_docs())
    estimates = dict(
        pairs.projected_pair_distances(spark, tables.dir, str(tmp_path)).collect()
    )
    within_tolerance, estimates_by_ids = [], {}
    for pair in tables.rows("line_pairs"):
        line_ids = [pair["left_id"], pair["right_id"]]
        if all(line_id in vectors for line_id in line_ids):
            pair_vectors = dict(enumerate(vectors[line_id] for line_id in line_ids))
            exact = math.dist(
                *brute_force.dense(
                    pair_vectors, brute_force.build_vocabulary(pair_vectors)
                )
            )
            estimate = estimates.pop(pair["pair_id"])
            assert estimate == 0 if exact == 0 else estimate > 0
            assert (
                estimates_by_ids.setdefault(frozenset(line_ids), estimate) == estimate
            )
            within_tolerance.append(abs(estimate - exact) <= 0.15 * exact)
    assert not estimates
    assert np.mean(within_tolerance) >= 0.98
    stored_rows = spark.read.parquet(f"{tmp_path}/reduced_vectors").collect()
    assert {row.line_id: len(row.reduced) for row in stored_rows} == dict.fromkeys(
        vectors, 256
    )


def test_approx_vocabulary_size_is_within_tolerance(spark, tables):
    reviews = [review for review in tables.long_reviews() if review["posted_at"]]
    rows = sorted(vocabulary.approx_vocabulary_size(spark, tables.dir).collect())
    assert {row.posted_year for row in rows} == {
        review["posted_at"].year for review in reviews
    }
    cumulative_terms = set()
    for row in rows:
        term_sets = [
            set(r["terms"]) for r in reviews if r["posted_at"].year == row.posted_year
        ]
        cumulative_terms.update(*term_sets)
        assert row.n_docs == len(term_sets)
        assert row.n_terms == pytest.approx(len(set.union(*term_sets)), rel=0.03)
        assert row.n_terms_so_far == pytest.approx(len(cumulative_terms), rel=0.03)


def assert_frequent_terms_found(spark, tables):
    exact_counts = Counter(
        term for review in tables.long_reviews() for term in review["terms"]
    )
    rows = {
        row.term: row
        for row in vocabulary.approx_frequent_terms(spark, tables.dir).collect()
    }
    n_tokens = exact_counts.total()
    assert {
        term for term, n in exact_counts.items() if n >= 0.002 * n_tokens
    } <= rows.keys()
    for term, row in rows.items():
        assert row.n_tokens == n_tokens
        assert exact_counts[term] >= 0.001 * n_tokens
        assert abs(row.n_estimate - exact_counts[term]) <= 0.0005 * n_tokens


def test_frequent_terms_are_found(spark, tables):
    assert_frequent_terms_found(spark, tables)


def test_frequent_terms_are_found_when_sketch_overflows(spark, tmp_path):
    def make_text(i):
        return " ".join([*(f"once{i}x{n}" for n in range(95)), "often", f"some{i % 5}"])

    reviews = [{"review_id": i, "text": make_text(i)} for i in range(2000)]
    assert_frequent_terms_found(spark, write_tables(tmp_path, {"reviews": reviews}))
