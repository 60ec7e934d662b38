"""Tests for the quality classifier: solver optimality, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_output_by_id,
    documents,
    create_df,
    junk,
    prose,
    with_conflicting_columns,
)
from themeloom.llm import jobs, quality_classifier
from themeloom.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    ngram_indicators,
    score_quality,
)
from themeloom.llm.ragged import Ragged

LABEL_SCHEMA = "doc_id long, label int"


def test_solver_minimizes_svm_objective(monkeypatch):
    monkeypatch.setattr(quality_classifier, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality_classifier, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 3))
    signs = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=40))
    values = Ragged(points.ravel(), np.arange(41) * 3)
    columns = values.with_values(values.places())
    weights, bias = dual_coordinate_descent(columns, values, signs, 3, 1)

    def objective(model):
        return (
            model @ model / 2
            + np.maximum(0, 1 - signs * (points @ model[:3] + model[3])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + step)
        for step in rng.normal(0, 0.01, (500, 4))
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "", "b b C!", "b"]
    batch_features = ngram_indicators(pa.array(texts)).to_lists().to_pylist()
    assert batch_features == [
        ngram_indicators(pa.array([text])).values.tolist() for text in texts
    ]


def test_classifies_held_out_documents_accurately(spark, sample):
    true_labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    actual = jobs.quality_scores(spark, sample.dir).collect()
    assert len(actual) == len(sample.table("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in actual
            if row.held_out and true_labels.get(row[0]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted)


@pytest.mark.parametrize("max_rows", [60, 20_000])
def test_fits_and_scores_edge_case_rows(spark, max_rows):
    rng = random.Random(2)
    texts = [(junk, prose)[i % 2](rng, 40) for i in range(200)] + EDGE_CASE_TEXTS * 2
    labels = create_df(spark, [(i, i % 2) for i in range(20, len(texts))], LABEL_SCHEMA)
    docs = with_conflicting_columns(documents(spark, texts), "quality")
    model = fit_quality_model(docs, labels, max_rows=max_rows)
    scored = collect_output_by_id(score_quality(docs, model), "quality")
    assert [row.predicted for row in scored[:20]] == [0, 1] * 10
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[200] == scored[201] and scored[200:208] == scored[208:]


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(
        documents(spark, ["any text"]), untrained_model
    ).first().quality == (0.5, 1)
    assert score_quality(documents(spark, []), untrained_model).collect() == []
