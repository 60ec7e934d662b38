"""Tests for Gaussian mixture models over dense vectors."""

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, sqrt, transform

from tests.brute_force import sample_ids, mixture_m_step, mixture_e_step
from tests.support import assert_rows_equal, counted_jobs, result_bytes
from themeloom.plans import mixtures
from themeloom.vectors.points import Points


def valid_vectors(tables):
    return {
        row["vector_id"]: row["features"]
        for row in tables.rows("review_vectors")
        if len(row["features"] or []) == 8
        and all(value is not None and math.isfinite(value) for value in row["features"])
    }


def test_em_matches_reference_after_twenty_iterations(spark, tables):
    vectors = valid_vectors(tables)
    points = np.array(list(vectors.values()))
    model = (
        [0.2] * 5,
        [vectors[id_] for id_ in sample_ids(vectors, 5, 42)],
        [np.eye(8)] * 5,
    )
    for _ in range(20):
        model = mixture_m_step(points, mixture_e_step(points, *model)[0], 0.001)
    probabilities, log_likelihood = mixture_e_step(points, *model)
    sizes = np.bincount(probabilities.argmax(axis=1), minlength=5)
    expected = [
        (i, weight, mean, covariance.ravel(), sizes[i], log_likelihood)
        for i, (weight, mean, covariance) in enumerate(zip(*model))
    ]
    assert_rows_equal(
        mixtures.gaussian_mixture_em(spark, tables.dir), expected, tolerance=1e-7
    )


def test_memberships_are_stable_after_extra_em_step(spark, tables):
    vectors = valid_vectors(tables)
    rows = mixtures.gaussian_mixture_memberships(spark, tables.dir).collect()
    assert len(rows) == tables.table("review_vectors").num_rows
    assert all(
        row[1:] == (False, None, None) for row in rows if row.vector_id not in vectors
    )

    scored_rows = [row for row in rows if row.usable]
    points = np.array([vectors[row.vector_id] for row in scored_rows])
    probabilities = np.array([row.probabilities for row in scored_rows])
    assert probabilities.shape == (len(vectors), 5)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.cluster_id for row in scored_rows] == probabilities.argmax(
        axis=1
    ).tolist()

    refit_probs, mixture_ll = mixture_e_step(
        points, *mixture_m_step(points, probabilities, 1e-6)
    )
    baseline = mixture_e_step(
        points, *mixture_m_step(points, np.ones((len(points), 1)), 0)
    )
    assert np.abs(refit_probs - probabilities).mean() < 0.01
    assert mixture_ll > baseline[1]


def test_selects_model_with_lowest_bic(spark, tables):
    points = np.array(list(valid_vectors(tables).values()))
    rows = sorted(mixtures.gaussian_mixture_selection(spark, tables.dir).collect())
    assert [row[:2] for row in rows] == [(k, i) for k in range(1, 7) for i in range(k)]
    best_k = min(rows, key=lambda row: row.bic).k
    for k, group in groupby(rows, key=lambda row: row.k):
        _, _, sizes, weights, means, covariances, *metrics = zip(*group)
        model = weights, means, np.reshape(covariances, (k, 8, 8))
        probabilities, mean_ll = mixture_e_step(points, *model)
        total_ll = mean_ll * len(points)
        bic = (45 * k - 1) * math.log(len(points)) - 2 * total_ll
        assert_rows_equal(
            set(zip(sizes, *metrics)), [(len(points), total_ll, bic, k == best_k)], 1e-7
        )
        assert sum(weights) == pytest.approx(1)
        refit_ll = mixture_e_step(
            points, *mixture_m_step(points, probabilities, 0.001)
        )[1]
        assert refit_ll - mean_ll < 0.01


def test_sampling_many_partitions_collects_only_sampled_vectors(spark):
    features = transform(sequence(lit(0), lit(199)), lambda i: sqrt(i) + col("id"))
    df = spark.range(0, 16_000, 1, 80).select("id", features).toDF("doc_id", "features")
    points = Points.of(df, 200)
    with counted_jobs(spark) as jobs:
        sampled = points.draw(128, seed=42)
    assert sampled[:, 0].tolist() == sample_ids(range(16_000), 128, 42)
    assert result_bytes(spark, jobs) < 80 * sampled.nbytes / 10
