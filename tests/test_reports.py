"""End-to-end report tests for the five clustering methods, run requests and the CLI."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, read_text_lines
from themeloom import cli
from themeloom.plans import reports, requests, scoring


def read_report(path):
    """Validate a JSON report and return its algorithm, WSSE and (id, size, error, terms) rows."""
    text = Path(path).read_text(encoding="utf-8")
    report = json.loads(text)
    assert text.startswith('{\n  "algorithm"')
    assert list(report) == ["algorithm", "WSSE", "clusters"]
    assert all(
        list(entry) == ["id", "size", "error", "terms"] for entry in report["clusters"]
    )
    assert report["WSSE"] == pytest.approx(
        sum(entry["error"] for entry in report["clusters"])
    )
    return (
        report["algorithm"],
        report["WSSE"],
        [tuple(c.values()) for c in report["clusters"]],
    )


@pytest.mark.parametrize(
    ("job", "weigh", "method", "algorithm"),
    [
        (reports.kmeans_wordcount_report, brute_force.counts, "W", "K-means"),
        (reports.kmeans_tfidf_report, brute_force.tfidf, "T", "TF-IDF"),
    ],
    ids=["W", "T"],
)
def test_reports_match_dense_kmeans(
    spark, tables, tmp_path, job, weigh, method, algorithm
):
    reference = brute_force.kmeans(weigh(tables.line_docs()))
    expected = [(*row, reference.wsse, algorithm) for row in reference.summary()]
    assert_rows_equal(job(spark, tables.dir, str(tmp_path)), expected)
    report = read_report(tmp_path / f"clusters_{method}_5_20.json")
    assert_rows_equal([report], [(algorithm, reference.wsse, reference.summary())])


def test_report_job_accepts_custom_corpus_and_parameters(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("a a b\nb\n")
    options = {"corpus": f"{tmp_path}/corpus.txt", "n_clusters": 1, "iterations": 2}
    result = reports.kmeans_wordcount_report(spark, "", str(tmp_path), **options)
    assert_rows_equal(result, [(0, 2, 2.0, ["a", "b"], 2.0, "K-means")])
    assert (tmp_path / "clusters_W_1_2.json").exists()


def test_raw_reviews_to_report_end_to_end(spark, tables, tmp_path):
    stop_words = {
        word
        for row in tables.rows("stop_words")
        for word in brute_force.words(row["word"])
    }
    docs = {
        review["review_id"]: [
            term for term in review["terms"] if term not in stop_words
        ]
        for review in tables.long_reviews()
    }
    reference = brute_force.kmeans(brute_force.tfidf(docs))
    result = reports.raw_reviews_to_report(spark, tables.dir, str(tmp_path))
    assert_rows_equal(result, [(*row, reference.wsse) for row in reference.summary()])
    assert sorted(read_text_lines(tmp_path / "corpus")) == sorted(
        map(" ".join, docs.values())
    )
    assert read_report(tmp_path / "clusters_T_5_20.json")[0] == "TF-IDF"


def test_kmeans_with_parallel_init_converges(spark, tables, tmp_path):
    rows = reports.kmeans_parallel_report(spark, tables.dir, str(tmp_path)).collect()
    centroids = {row.cluster_id: {} for row in rows}
    for row in (row for row in rows if row.term is not None):
        centroids[row.cluster_id][row.term] = row.weight
    vectors = brute_force.tfidf(tables.line_docs(), math.log10)
    reference = brute_force.kmeans(vectors, start=centroids, iterations=0)

    assert centroids.keys() <= set(range(8)) and len(centroids) > 1
    metrics = {(row.cluster_id, row["size"], row.error, row.wsse) for row in rows}
    assert_rows_equal(
        metrics, [(*row[:3], reference.wsse) for row in reference.summary()]
    )
    assert reference.wsse < brute_force.sum_squared_errors(
        brute_force.dense(vectors, reference.terms)
    )
    assert (
        brute_force.kmeans(vectors, start=centroids, iterations=1).wsse
        > 0.999 * reference.wsse
    )
    for cluster_id, _, _, terms in read_report(tmp_path / "clusters_K_8_20.json")[2]:
        centroid = centroids[cluster_id]
        assert terms == sorted(centroid, key=lambda term: (centroid[term], term))[-10:]
        assert set(terms) == {
            r.term for r in rows if r.is_top and r.cluster_id == cluster_id
        }


def test_bisecting_kmeans_computes_distances_to_leaf_centroids(spark, tables, tmp_path):
    rows = reports.bisecting_kmeans_report(spark, tables.dir, str(tmp_path)).collect()
    vectors = brute_force.tfidf(tables.line_docs(), math.log10)
    terms = brute_force.build_vocabulary(vectors)
    matrix = brute_force.dense(vectors, terms)
    labels = brute_force.align_labels(
        vectors, {row.line_id: row.cluster_id for row in rows}
    )
    means = brute_force.cluster_means(matrix, labels)
    sq_dists = np.array(
        [((row - means[label]) ** 2).sum() for row, label in zip(matrix, labels)]
    )

    assert set(labels) == set(range(8))
    assert sq_dists.sum() < brute_force.sum_squared_errors(matrix)
    sizes = np.bincount(labels)[labels]
    errors = np.bincount(labels, sq_dists)[labels]
    wsse = np.full(len(labels), sq_dists.sum())
    assert_rows_equal(rows, zip(vectors, labels, sq_dists, sizes, errors, wsse))
    reference = brute_force.KMeansResult(
        list(vectors), terms, means, labels, sq_dists, []
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/centres"), reference.weights())
    report = read_report(tmp_path / "clusters_B_8_20.json")
    assert_rows_equal(
        [report], [("Bisecting K-Means", reference.wsse, reference.summary())]
    )


def test_gaussian_mixture_converges_and_outperforms_single_gaussian(
    spark, tables, tmp_path
):
    result = reports.gaussian_mixture_report(
        spark, tables.dir, str(tmp_path)
    ).toPandas()
    terms, points = brute_force.top_terms_tfidf(tables.line_docs(), 200)
    pivoted = result.pivot(index="cluster_id", columns="term")
    means, variances = (
        pivoted[name][terms].to_numpy() for name in ("mean", "variance")
    )
    weights, sizes = (pivoted[name][terms[0]].to_numpy() for name in ("share", "size"))

    def run_e_step(weights, means, variances):
        covariances = [np.diag(np.maximum(diagonal, 0.001)) for diagonal in variances]
        return brute_force.mixture_e_step(points, weights, means, covariances)

    probabilities, mixture_ll = run_e_step(weights, means, variances)
    assert len(result) == 8 * len(terms) and variances.min() >= 0.001
    assert weights.sum() == pytest.approx(1)
    assert result["log_likelihood"].to_numpy() == pytest.approx(mixture_ll)
    assert (
        sizes.tolist()
        == np.bincount(probabilities.argmax(axis=1), minlength=8).tolist()
    )

    baseline_ll = run_e_step([1.0], [points.mean(axis=0)], [points.var(axis=0)])[1]
    new_weights, new_means, covariances = brute_force.mixture_m_step(
        points, probabilities, 0
    )
    refit_ll = run_e_step(new_weights, new_means, map(np.diag, covariances))[1]
    assert refit_ll - mixture_ll < 0.02 * (mixture_ll - baseline_ll)
    clusters = read_report(tmp_path / "clusters_G_8_20.json")[2]
    assert [size for _, size, _, _ in clusters] == sizes[sizes > 0].tolist()


@pytest.mark.exhaustive
@pytest.mark.parametrize("method", "WTKBG")
@pytest.mark.parametrize(
    "text", ["", "a b\n", "a b\na b\na b\n", " \n  \n", "a\nb\n \n"]
)
def test_all_methods_handle_degenerate_corpus(spark, tmp_path, method, text):
    (tmp_path / "corpus.txt").write_text(text)
    report = reports.cluster_corpus(
        spark, f"{tmp_path}/corpus.txt", method, 4, 3, str(tmp_path)
    )
    _, wsse, clusters = read_report(report.path)
    line_counts = Counter(line.strip() for line in text.splitlines())
    assert sorted(size for _, size, _, _ in clusters) == sorted(line_counts.values())
    assert wsse == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("arguments", [("X", 5, 20), ("W", 0, 20), ("W", 5, 0)])
def test_cluster_corpus_rejects_invalid_arguments(spark, odd, arguments):
    with pytest.raises(ValueError):
        reports.cluster_corpus(spark, f"{odd.dir}/review_lines.parquet", *arguments)


def test_new_report_overwrites_existing_file(spark, sample, odd, tmp_path):
    scoring.nested_report_file(spark, sample.dir, str(tmp_path))
    result = scoring.nested_report_file(spark, odd.dir, str(tmp_path))
    assert_rows_equal(
        result, [read_report(tmp_path / "saved_model_report.json")], tolerance=0
    )


def test_runs_valid_requests_and_rejects_invalid_ones(spark, odd, tmp_path):
    rows = sorted(
        requests.cluster_run_requests(spark, odd.dir, str(tmp_path)).collect()
    )
    statuses = (
        ["done"] * 5
        + ["bad_method"] * 3
        + ["bad_clusters"] * 4
        + ["bad_iterations"] * 2
    )
    assert [row.status for row in rows] == statuses
    assert all(row[2:] == (None,) * 4 for row in rows[5:])

    docs = odd.line_docs()
    wordcount_run = brute_force.kmeans(brute_force.counts(docs), k=3, iterations=2)
    tfidf_run = brute_force.kmeans(brute_force.tfidf(docs), k=len(docs), iterations=1)
    for row, run in zip(rows, [wordcount_run, wordcount_run, tfidf_run]):
        assert (row.n_found, row.wsse) == (len(run.sizes), pytest.approx(run.wsse))
    assert [row.n_found for row in rows[3:5]] == [2, 1]

    files = sorted(tmp_path.glob("*.json"))
    assert [path.stem for path in files] == [
        f"request_{n}_{m}" for n, m in enumerate("WWTKB", 1)
    ]
    for row, (algorithm, wsse, clusters) in zip(rows, map(read_report, files)):
        assert row[2:] == (algorithm, len(docs), len(clusters), wsse)


def test_cli_clusters_text_files(spark, odd, tmp_path):
    lines = [row["line"] for row in odd.rows("review_lines")]
    (tmp_path / "corpus.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    cli.main(
        [
            "cluster",
            f"{tmp_path}/corpus.txt",
            "T",
            "3",
            "4",
            f"--out={tmp_path}",
            "--seed=9",
        ]
    )
    docs = dict(enumerate(map(brute_force.line_terms, lines)))
    reference = brute_force.kmeans(brute_force.tfidf(docs), k=3, seed=9, iterations=4)
    report = read_report(tmp_path / "clusters_T_3_4.json")
    assert_rows_equal([report], [("TF-IDF", reference.wsse, reference.summary())])


@pytest.mark.parametrize(
    "arguments", ["w 5 20", "W 5.0 20", "W 5 0", "W 2147483648 20"]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["cluster", "corpus.txt", *arguments.split()])


def test_cli_lists_and_runs_jobs(spark, odd, tmp_path, capsys):
    cli.main(["jobs"])
    assert "\nterm_index: " in capsys.readouterr().out
    cli.main(["run", "term_index", odd.dir, f"--out={tmp_path}"])
    terms = brute_force.build_vocabulary(brute_force.counts(odd.line_docs()))
    for table in ("result", "vocabulary"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{table}"), zip(terms, range(len(terms)))
        )
