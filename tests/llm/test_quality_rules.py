"""Test rule statistics against reference counts and the anomaly filter against labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_output_by_id,
    documents,
    create_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.isolation_forest import IsolationForest
from themeloom.llm.quality_rules import (
    COUNT_FIELDS,
    apply_quality_rules,
    fit_anomaly_filter,
    text_statistics,
    with_statistics,
)
from themeloom.runtime import materialize

LABEL_SCHEMA = "doc_id long, label int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [*"aAé#<  \n\n\r\xa0", "a b c ", "a a "]


def counted(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join), max_size=8
    )
)
def test_statistics_match_reference_counts(texts):
    actual = text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name] for name in COUNT_FIELDS[:5]))) == list(
        map(counted, texts)
    )


def test_isolation_forest_scores_outlier_highest_and_is_neutral_on_constant_data():
    points = np.vstack([np.random.default_rng(1).normal(size=(255, 2)), [9, 9]])
    scores = IsolationForest.fit(points, 100, 256, seed=1).scores(points)
    assert scores[-1] > 0.8 > scores[:-1].max() and np.median(scores) < 0.5
    for n_points in (0, 1, 50):
        forest = IsolationForest.fit(np.ones((n_points, 2)), 5, 256, seed=1)
        assert forest.scores(points[:1]).tolist() == [0.5]


def test_applies_exact_thresholds_and_rejects_unlabelled_junk(spark):
    rng = random.Random(2)
    half_repeated = "a " * 25 + prose(rng, 25)
    boundary_texts = [
        prose(rng, 49),
        prose(rng, 50),
        half_repeated,
        "a " + half_repeated,
    ]
    texts = [(prose if i % 12 else junk)(rng, 150) for i in range(360)]
    labels = create_df(
        spark, [(i, int(i % 12 > 0)) for i in range(120, 360)], LABEL_SCHEMA
    )
    docs = with_conflicting_columns(
        documents(spark, texts + boundary_texts + EDGE_CASE_TEXTS * 2),
        "statistics",
        "verdict",
    )
    stats_df = materialize(with_statistics(docs))
    verdicts = collect_output_by_id(
        apply_quality_rules(stats_df, fit_anomaly_filter(stats_df, labels)), "verdict"
    )
    correct = [verdict.kept == (i % 12 > 0) for i, verdict in enumerate(verdicts[:120])]
    assert sum(correct) >= 0.98 * len(correct)
    assert [verdict.base_failed for verdict in verdicts[360:364]] == [
        True,
        False,
        False,
        True,
    ]
    assert all(verdict.base_failed and not verdict.kept for verdict in verdicts[364:])


def test_only_base_rules_apply_without_labels_or_rows(spark):
    rng = random.Random(3)
    empty_labels = create_df(spark, [], LABEL_SCHEMA)
    for texts in ([], [junk(rng, 60), prose(rng, 60), prose(rng, 60)]):
        stats_df = with_statistics(documents(spark, texts))
        anomaly_filter = fit_anomaly_filter(stats_df, empty_labels)
        assert anomaly_filter.threshold == math.inf
        result_df = apply_quality_rules(stats_df, anomaly_filter).select("verdict.kept")
        assert_rows_equal(result_df, [(True,)] * len(texts))


def test_job_matches_reference_counts_and_labels(spark, sample):
    actual = jobs.quality_rule_verdicts(spark, sample.dir).collect()
    expected = [
        (row["doc_id"], *counted(row["text"])) for row in sample.rows("documents")
    ]
    assert_rows_equal([row[:6] for row in actual], expected)
    true_labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    correct = [
        row.kept == true_labels[row[0]]
        for row in actual
        if row[0] in true_labels and not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
