"""Tests for initializing, resuming, refitting and persisting K-Means models."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_rows_equal
from themeloom.clustering import lloyd
from themeloom.clustering.bisecting import fit_bisecting_tree
from themeloom.clustering.methods import FIXED_INIT
from themeloom.clustering.resumable import fit_with_checkpoints
from themeloom.plans import training
from themeloom.sources.corpus import load_corpus_documents
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import Features


def test_random_init_samples_different_input_rows_per_call(spark, odd):
    input_rows = {tuple(row.values()) for row in odd.rows("review_lines")}
    samples = [
        sorted(training.random_start_sample(spark, odd.dir).collect()) for _ in range(2)
    ]
    assert samples[0] != samples[1]
    for rows in samples:
        assert [row.cluster_id for row in rows] == list(range(5))
        assert len({(row.line_id, row.line) for row in rows} & input_rows) == 5


def test_sparse_centroids_match_reference_with_same_init(spark, tables):
    rows = training.sparse_kmeans_centroids(spark, tables.dir, seed=3).collect()
    counts = brute_force.counts(tables.line_docs())
    start_ids = rows[0].start_ids
    reference = brute_force.kmeans(
        counts, start={n: counts[id_] for n, id_ in enumerate(start_ids)}
    )
    assert len(set(start_ids)) == 5
    assert_rows_equal(rows, [(*row, start_ids) for row in reference.weights()])


def test_resumed_run_matches_uninterrupted_run(spark, all_tables, tmp_path):
    reference = brute_force.kmeans(brute_force.counts(all_tables.line_docs()))
    assert_rows_equal(
        training.kmeans_resume(spark, all_tables.dir, str(tmp_path), 2),
        reference.members(),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/assignments"), reference.members()
    )


def test_resume_skips_completed_iterations_and_ignores_partial_checkpoint(
    spark, sample, tmp_path, monkeypatch
):
    counts = Features(load_corpus_documents(spark, sample.dir)).counts
    fit_with_checkpoints(spark, counts, FIXED_INIT, 3, str(tmp_path))
    # Simulate a checkpoint for iteration 4 that was interrupted before being marked complete.
    partial_checkpoint = next(tmp_path.rglob("iteration=3")).with_name("iteration=4")
    partial_checkpoint.mkdir()
    (partial_checkpoint / "part-00000.parquet").write_bytes(b"PAR1")

    calls, original_average = [], lloyd.average
    monkeypatch.setattr(
        lloyd, "average", lambda *args: calls.append(args) or original_average(*args)
    )
    centroids = fit_with_checkpoints(spark, counts, FIXED_INIT, 5, str(tmp_path))
    assert len(calls) == 2
    reference = brute_force.kmeans(brute_force.counts(sample.line_docs()), iterations=5)
    assert_rows_equal(
        centroids.means().select("cluster_id", "term", "weight"), reference.weights()
    )


def test_warm_start_stops_at_convergence(spark, tables, tmp_path):
    saved = tables.saved()
    reference = brute_force.kmeans(brute_force.counts(tables.line_docs()), start=saved)
    labels = [labels for labels, _ in reference.history]
    n_iter = next(
        (n + 1 for n in range(1, 20) if (labels[n] == labels[n - 1]).all()), 20
    )
    initial = dict(zip(saved, brute_force.dense(saved, reference.terms)))
    expected = [
        (
            cluster_id,
            size,
            error,
            math.dist(initial[cluster_id], reference.centres[cluster_id]),
            n_iter,
        )
        for cluster_id, size, error, _ in reference.summary()
    ]
    assert_rows_equal(
        training.kmeans_warm_start(spark, tables.dir, str(tmp_path)), expected
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/centroids"), reference.weights())
    assert tables.saved() == saved


def test_unit_length_kmeans_matches_dense_kmeans(spark, tables):
    reference = brute_force.kmeans(
        brute_force.l2_normalize(brute_force.tfidf(tables.line_docs()))
    )
    expected = [(*row, reference.wsse) for row in reference.summary()]
    assert_rows_equal(training.kmeans_unit_tfidf(spark, tables.dir), expected)


def test_cluster_of_blank_lines_keeps_zero_centroid(spark, tmp_path, any_model_size):
    lines = [
        (1, " "),
        (2, "  "),
        (3, " ".join(f"term{n}" for n in range(40))),
        (4, "b"),
    ]
    dataset = write_tables(tmp_path, {"review_lines": lines})
    rows = (
        training.kmeans_unit_tfidf(spark, dataset.dir).select("size", "terms").collect()
    )
    assert len(rows) == 3 and (2, []) in rows


def test_minibatch_wsse_is_close_to_full_batch(spark, tables):
    rows = training.minibatch_kmeans(spark, tables.dir).collect()
    vectors = brute_force.l2_normalize(brute_force.tfidf(tables.line_docs()))
    centres = {row.cluster_id: {} for row in rows}
    for row in rows:
        centres[row.cluster_id][row.term] = row.weight
    (wsse,) = {row.wsse for row in rows}
    assert wsse == pytest.approx(
        brute_force.kmeans(vectors, start=centres, iterations=0).wsse
    )
    assert wsse <= brute_force.kmeans(vectors).wsse * (
        1.05 if len(vectors) >= 1000 else 1.15
    )


def test_loaded_model_labels_training_and_new_documents(spark, tables, tmp_path):
    docs = tables.line_docs()
    reference = brute_force.kmeans(brute_force.tfidf(docs, math.log10), k=8, seed=42)
    assert_rows_equal(
        training.kmeans_predictions(spark, tables.dir, str(tmp_path)),
        reference.members(),
    )

    new_docs = {
        1: [*max(docs.values(), key=lambda terms: len(set(terms))), "unheard"],
        2: ["unheard"],
    }
    new_df = spark.createDataFrame(
        list(new_docs.items()), "doc_id bigint, terms array<string>"
    )
    predictions = training.predict(
        spark, DocumentVectors.of(new_df), f"{tmp_path}/model"
    )
    matrix = brute_force.dense(
        brute_force.tfidf(new_docs, math.log10, training=docs), reference.terms
    )
    expected = zip(new_docs, *brute_force.nearest(matrix, reference.centres))
    assert_rows_equal(predictions.select("doc_id", "cluster_id", "sq_dist"), expected)


def test_changed_corpus_does_not_resume_from_stale_checkpoints(spark, tmp_path):
    for name, words in {"old": "a a a a a a", "new": "a b c d e f"}.items():
        dataset = write_tables(
            tmp_path / name, {"review_lines": list(enumerate(words.split()))}
        )
        reference = brute_force.kmeans(brute_force.counts(dataset.line_docs()))
        assert_rows_equal(
            training.kmeans_resume(spark, dataset.dir, f"{tmp_path}/out"),
            reference.members(),
        )


def test_loaded_tree_labels_training_and_new_documents(spark, tables, tmp_path):
    rows = training.bisecting_predictions(spark, tables.dir, str(tmp_path)).collect()
    vectors = Features(load_corpus_documents(spark, tables.dir)).tfidf_log10
    fitted = (
        fit_bisecting_tree(vectors, 8, 20, 42)
        .leaves.documents()
        .select("doc_id", "corpus")
    )
    assert_rows_equal(
        fitted, [(row.doc_id, row.path) for row in rows if row.source == "train"]
    )

    centres = {}
    for path, is_mean, term, weight in spark.read.parquet(
        f"{tmp_path}/model/tree"
    ).collect():
        centres.setdefault((path, is_mean), {}).update(
            {term: weight} if term is not None else {}
        )
    docs = tables.line_docs()
    terms = brute_force.build_vocabulary(brute_force.counts(docs))
    centres = dict(zip(centres, brute_force.dense(centres, terms)))
    leaves = sorted(path for path, is_mean in centres if is_mean)
    expected = []
    reviews = {row["review_id"]: row["terms"] for row in tables.long_reviews()}
    for source, texts in {"train": docs, "new": reviews}.items():
        matrix = brute_force.dense(
            brute_force.tfidf(texts, math.log10, training=docs), terms
        )
        for doc_id, point in zip(texts, matrix):
            path = ""
            while path not in leaves:
                children = {side: centres[f"{path}{side}", False] for side in (0, 1)}
                path += str(brute_force.nearest(point[None], children)[0][0])
            sq_dist = np.square(point - centres[path, True]).sum()
            expected.append((source, doc_id, path, leaves.index(path), sq_dist))
    assert len(leaves) == 8
    assert_rows_equal(rows, expected)


def test_tree_without_splits_has_one_leaf(spark, tmp_path, any_model_size):
    rows = {
        "review_lines": [(1, "a"), (2, "a")],
        "reviews": [{"review_id": 1, "text": "b " * 60}],
    }
    predictions = training.bisecting_predictions(
        spark, write_tables(tmp_path, rows).dir
    )
    assert_rows_equal(
        predictions,
        [(*doc, "", 0, 0.0) for doc in [("train", 1), ("train", 2), ("new", 1)]],
    )
