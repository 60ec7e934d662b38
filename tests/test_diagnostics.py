"""Test cluster quality metrics against brute-force pairwise implementations."""

import math
from bisect import bisect_left, bisect_right
from itertools import permutations

import numpy as np

from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_rows_equal
from themeloom.plans import diagnostics, scoring


def expected_saved_assignments(tables):
    """Return the count matrix, each row's nearest saved cluster and its squared distance to it."""
    counts = brute_force.counts(tables.line_docs())
    result = brute_force.kmeans(counts, start=tables.saved(), iterations=0)
    return brute_force.dense(counts, result.terms), result.labels, result.sq_dists


def test_silhouettes_match_pairwise_definition(spark, all_tables):
    matrix, labels, _ = expected_saved_assignments(all_tables)
    gram = matrix @ matrix.T
    sq_dists = np.add.outer(np.diag(gram), np.diag(gram)) - 2 * gram
    masks = {label: labels == label for label in np.unique(labels)}
    scores = np.zeros(len(labels))
    for row, label in enumerate(labels):
        if masks[label].sum() > 1:
            intra_dist = sq_dists[row, masks[label]].sum() / (masks[label].sum() - 1)
            inter_dist = min(
                sq_dists[row, mask].mean() for c, mask in masks.items() if c != label
            )
            scores[row] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    expected = [
        (c, mask.sum(), scores[mask].mean(), scores.mean()) for c, mask in masks.items()
    ]
    assert_rows_equal(diagnostics.cluster_silhouette(spark, all_tables.dir), expected)


def test_separation_compares_cluster_means(spark, all_tables):
    matrix, labels, _ = expected_saved_assignments(all_tables)
    means = brute_force.cluster_means(matrix, labels)
    scatter = {
        c: np.linalg.norm(matrix[labels == c] - means[c], axis=1).mean() for c in means
    }
    expected = []
    for left, right in permutations(means, 2):
        distance = math.dist(means[left], means[right])
        expected.append(
            (
                left,
                right,
                distance,
                scatter[left],
                (scatter[left] + scatter[right]) / distance,
            )
        )
    assert_rows_equal(diagnostics.cluster_separation(spark, all_tables.dir), expected)


def test_quantiles_are_observed_distances_within_rank_error_bound(spark, tables):
    _, labels, sq_dists = expected_saved_assignments(tables)
    rows = diagnostics.approx_distance_quantiles(spark, tables.dir).collect()
    assert {row.cluster_id for row in rows} == set(labels)
    for cluster_id, size, *quantiles in rows:
        sorted_dists, max_rank_error = (
            sorted(sq_dists[labels == cluster_id]),
            1 + 0.005 * size,
        )
        assert size == len(sorted_dists)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_dists, value) + 1,
                bisect_right(sorted_dists, value) + 1,
            )
            assert any(
                abs(rank - probability * size) <= max_rank_error for rank in ranks
            )


def test_quantile_error_bound_holds_when_input_exceeds_sketch_size(spark, tmp_path):
    n_lines = 10 * diagnostics.QUANTILE_SKETCH_SIZE
    term_counts = np.random.default_rng(1).integers(1, 30, (n_lines, 3))
    lines = [
        (n, "a " * a + "b " * b + "c " * c) for n, (a, b, c) in enumerate(term_counts)
    ]
    tables = write_tables(
        tmp_path, {"review_lines": lines, "saved_centroids": [(0, "z", 1.0)]}
    )
    sorted_dists = sorted((term_counts**2).sum(axis=1) + 1)
    ((_, size, *quantiles),) = diagnostics.approx_distance_quantiles(
        spark, tables.dir
    ).collect()
    assert size == n_lines
    for probability, value in zip((0.5, 0.9, 0.99), quantiles):
        assert bisect_left(sorted_dists, value) / size - 0.005 <= probability
        assert bisect_right(sorted_dists, value) / size + 0.005 >= probability


def test_single_cluster_has_no_second_nearest_centroid(spark, tmp_path):
    rows = {"review_lines": [(1, "a"), (2, "b b")], "saved_centroids": [(7, "a", 1.0)]}
    tables = write_tables(tmp_path, rows)
    expected = [(1, 7, 0.0, None, None), (2, 7, 5.0, None, None)]
    assert_rows_equal(scoring.nearest_centroid(spark, tables.dir), expected)
    assert_rows_equal(
        diagnostics.cluster_silhouette(spark, tables.dir), [(7, 2, 0.0, 0.0)]
    )
    assert_rows_equal(diagnostics.cluster_separation(spark, tables.dir), [])


def test_outlier_can_be_attributed_to_missing_term(spark, tmp_path, any_model_size):
    inlier_text = "a " * 9 + "b " * 7 + "c " * 7
    lines = [*((i, inlier_text) for i in range(30)), (99, "a " * 9 + "z")]
    centroid = [(0, "a", 9.0), (0, "c", 7.0), (0, "b", 7.0)]
    tables = write_tables(
        tmp_path, {"review_lines": lines, "saved_centroids": centroid}
    )
    assert_rows_equal(
        diagnostics.cluster_outliers(spark, tables.dir),
        [(99, 0, math.sqrt(99), 1.0, "b")],
    )
