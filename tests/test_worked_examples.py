"""Tests that run jobs on small synthetic inputs and compare with hand-computed results."""

import json
from datetime import date, datetime
from math import hypot, log, log10, sqrt

import pytest

from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_rows_equal, read_text_lines
from themeloom.plans import (
    businesses,
    features,
    pairs,
    training,
    vocabulary,
)

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
TABLES = {
    "review_lines": [(1, "aa bb aa"), (2, "bb"), (3, "aa cc cc"), (4, "aa bb")],
    "line_pairs": [(1, 2, 3), (2, 1, 4), (3, 1, 99)],
    "saved_centroids": [(0, "aa", 2.0), (0, "bb", 1.0), (1, "cc", 2.0), (1, "bb", 0.5)],
    "businesses": [(1, "One", "Aston", ["Food", "Bars"]), (2, None, "Aston", ["Food"])],
    "stop_words": [("ZZ",)],
    "reviews": [
        (1, 7, 1, 5, datetime(2021, 1, 5), "AA! " * 52, 2, 0, 0),
        (2, 7, 2, 2, datetime(2021, 2, 5), "aa " * 42 + "zz " * 21, None, 0, 0),
        (3, 8, 2, 9, datetime(2021, 2, 6), "cc " * 52, 1, 0, 0),
        (4, 8, 2, 1, datetime(2021, 2, 7), "too short", 9, 0, 0),
    ],
}
# IDF values: "aa" and "bb" each appear in three of the four lines, and "cc" in one.
COMMON, RARE = log(4 / 3), log(4)


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def test_business_records_are_written_as_json_lines(spark, worked, tmp_path):
    businesses.business_report_json(spark, worked.dir, str(tmp_path))
    cluster_0 = {"id": 0, "size": 1}
    cluster_1 = {"id": 1, "size": 1}
    assert list(
        map(json.loads, sorted(read_text_lines(tmp_path / "business_reports")))
    ) == [
        {"business-id": 1, "name": "One", "reviews": 1, "clusters": [cluster_0]},
        {"business-id": 2, "reviews": 2, "clusters": [cluster_0, cluster_1]},
    ]


def test_sparse_kmeans_reads_text_files(spark, tmp_path):
    lines = ["aa bb aa", "bb", "cc cc"]
    (tmp_path / "corpus.txt").write_text("\n".join(lines))
    start_ids = brute_force.sample_ids(range(3), 3, seed=1)
    counts = [{"aa": 2.0, "bb": 1.0}, {"bb": 1.0}, {"cc": 2.0}]
    expected = [
        (i, *entry, start_ids)
        for i, id_ in enumerate(start_ids)
        for entry in counts[id_].items()
    ]
    centroids = training.sparse_kmeans_centroids(
        spark, "", f"{tmp_path}/corpus.txt", seed=1
    )
    assert_rows_equal(centroids, expected)
