"""What jobs collect and shuffle once their models are too wide to collect in every pass."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, floor, format_string

from tests.made_up import write_tables
from tests.support import (
    assert_rows_equal,
    counted_jobs,
    result_bytes,
    setting,
    shuffled_rows,
)
from themeloom.clustering import lloyd
from themeloom.clustering.bisecting import assign_to_leaves
from themeloom.clustering.seeding import Draw, init_random_centroids
from themeloom.plans import reports, requests, selection, topics, training
from themeloom.runtime import BROADCAST_LIMIT_KEY
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import Features
from themeloom.vectors.sums import LocalSums, VectorSums

LIMIT = 200_000
N_WEIGHTS = 120_000
JOBS = [
    (requests.cluster_run_requests, {}),
    (selection.feature_agreement, {}),
    (training.kmeans_predictions, {}),
    (reports.kmeans_tfidf_report, {}),
    (selection.compare_clusterers, {}),
    (selection.kmeans_best_of_seeds, {}),
    (training.kmeans_warm_start, {}),
    (topics.bisecting_tree, {"draw": Draw(2, 42)}),
    (topics.archive_lineage, {}),
    (selection.kmeans_convergence_trace, {}),
    (reports.raw_reviews_to_report, {}),
    (training.sparse_kmeans_centroids, {"seed": 1}),
    (selection.wsse_by_k, {}),
    (training.kmeans_unit_tfidf, {}),
    (reports.bisecting_kmeans_report, {"n_clusters": 2}),
    (training.kmeans_resume, {"pause_after": 1}),
    (training.bisecting_predictions, {"draw": Draw(2, 42)}),
]


@pytest.fixture(scope="module")
def texts():
    """Made-up reviews on two topics, each with a hundred chance words beside the topic's own."""
    dice = random.Random(4)
    return [
        " ".join(
            f"t{number % 2}w{dice.randrange(4)} r{dice.randrange(9000)}"
            for _ in range(100)
        )
        for number in range(24)
    ]


@pytest.fixture(scope="module")
def wide(texts, tmp_path_factory):
    reviews = [
        {
            "review_id": number,
            "posted_at": datetime(2020 + number // 12, 6, 1),
            "text": text,
        }
        for number, text in enumerate(texts)
    ]
    rows = {
        "review_lines": list(enumerate(texts)),
        "reviews": reviews,
        "review_archive": reviews,
        "saved_centroids": [(3, "t0w0", 25.0), (7, "t1w0", 25.0)],
        "run_requests": [(1, "W", "2", "2"), (2, "T", "2", "2")],
    }
    return write_tables(tmp_path_factory.mktemp("wide"), rows)


@pytest.mark.parametrize(
    ("job", "options"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
def test_no_pass_collects_wide_sums_and_the_rows_stay(
    spark, wide, monkeypatch, job, options
):
    expected = job(spark, wide.dir, **options).collect()
    collected = []
    collect = DocumentVectors.collect_if_small

    def noted(*arguments):
        table = collect(*arguments)
        collected.append(0 if table is None else table.nbytes)
        return table

    monkeypatch.setattr(DocumentVectors, "collect_if_small", noted)
    with setting(spark, BROADCAST_LIMIT_KEY, LIMIT):
        assert_rows_equal(job(spark, wide.dir, **options), expected)
    assert max(collected) <= LIMIT / 16


def shuffled_rows_per_iteration(spark, vectors, draws, samples=lloyd.NO_SAMPLES):
    start = init_random_centroids(vectors, draws)
    expected = lloyd.average(vectors, lloyd.average(vectors, start, samples), samples)
    with setting(spark, BROADCAST_LIMIT_KEY, 20_000), vectors.cached() as kept:
        centroids = lloyd.average(kept, start, samples)
        with counted_jobs(spark) as jobs:
            centroids = lloyd.average(kept, centroids, samples)
    assert_rows_equal(centroids.means(), expected.means().collect())
    return shuffled_rows(spark, jobs)


def test_yearly_models_are_not_shuffled_weight_by_weight(spark, texts):
    rows = [
        (number, text.split(), str(2020 + number % 3))
        for number, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, terms array<string>, corpus string"
    )
    assert (
        shuffled_rows_per_iteration(spark, Features(docs).unit_tfidf, [Draw(3, 1)])
        < 500
    )


def test_refitted_models_are_not_shuffled_weight_by_weight(spark, texts):
    rows = [(number, text.split()) for number, text in enumerate(texts)]
    vectors = Features(
        spark.createDataFrame(rows, "doc_id bigint, terms array<string>")
    ).unit_tfidf
    draws = [Draw(3, run) for run in range(3)]
    samples = {n: lloyd.Sample(0.5, n) for n in (1, 2)}
    assert shuffled_rows_per_iteration(spark, vectors, draws, samples) < 500


@pytest.fixture(scope="module")
def weights(spark):
    """Four made-up centroids over the same terms; centroid `n` weighs each of them `n + 1`."""
    cluster_id = col("id") % 4
    term = format_string("w%d", floor(col("id") / 4))
    cells = spark.range(N_WEIGHTS).select(cluster_id, term, cluster_id + 1.0)
    return cells.toDF("cluster_id", "term", "weight")


def sorted_weight_columns(weights):
    table = weights.select("cluster_id", "term", "weight").toArrow()
    return table.sort_by([("cluster_id", "ascending"), ("term", "ascending")]).columns


def test_a_stored_model_is_not_collected_weight_by_weight(spark, weights):
    stored = weights.union(
        spark.createDataFrame([(9, None, 0.0)], weights.schema.toNullable())
    )
    with counted_jobs(spark) as jobs:
        centroids = VectorSums.from_weights(stored)
    assert result_bytes(spark, jobs) < 8 * N_WEIGHTS
    assert isinstance(centroids, LocalSums)
    assert sorted_weight_columns(centroids.means()) == sorted_weight_columns(stored)


def test_a_wide_save_is_resumed_without_collecting_it(spark, weights, tmp_path):
    saved = VectorSums.from_weights(weights)
    saved.partials().write.parquet(str(tmp_path / "save"))
    with setting(spark, BROADCAST_LIMIT_KEY, 64 * N_WEIGHTS), counted_jobs(
        spark
    ) as jobs:
        resumed = VectorSums.from_stored(spark.read.parquet(str(tmp_path / "save")))
    assert result_bytes(spark, jobs) < 8 * N_WEIGHTS
    assert resumed.membership == saved.membership
    assert sorted_weight_columns(resumed.means()) == sorted_weight_columns(weights)


def test_a_stored_tree_is_not_collected_weight_by_weight(spark, weights):
    path = (col("cluster_id") % 2).cast("string")
    is_mean = col("cluster_id") >= 2
    centres = weights.select(
        path.alias("path"), is_mean.alias("is_mean"), "term", "weight"
    )
    terms = [f"w{number}" for number in range(N_WEIGHTS // 4)]
    docs = spark.createDataFrame(
        [(1, terms), (2, terms * 4)], "doc_id bigint, terms array<string>"
    )
    with counted_jobs(spark) as jobs:
        leaves = assign_to_leaves(DocumentVectors.of(docs), centres).select(
            "doc_id", "path", "sq_dist"
        )
        assert_rows_equal(leaves, [(1, "0", 4.0 * len(terms)), (2, "1", 0.0)])
    assert result_bytes(spark, jobs) < 8 * N_WEIGHTS
