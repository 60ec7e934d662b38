"""Test language identification: held-out accuracy, false-positive correction and edge cases."""

import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    SYLLABLES,
    collect_output_by_id,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, setting
from themeloom.llm import jobs, language
from themeloom.llm.language import (
    fit_language_filters,
    identify_language,
    filter_known_languages,
)
from themeloom.runtime import BROADCAST_LIMIT_KEY

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    langs = [*SYLLABLES] * 30 + ["cc"]
    return [(doc_id, prose(rng, 100, lang), lang) for doc_id, lang in enumerate(langs)]


@pytest.fixture(scope="module")
def filters(spark, rows):
    return fit_language_filters(create_df(spark, rows, SCHEMA))


def gibberish(length):
    return "".join(random.Random(2).choices("bcdfghjqwxyz", k=length))


def test_held_out_accuracy_meets_threshold(spark, sample):
    lang_by_id = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    predictions = jobs.language_predictions(spark, sample.dir).collect()
    assert len(predictions) == len(lang_by_id) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_edge_cases_return_expected_predictions(spark, filters):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "12 ?! 😀",
        "x",
        "x",
        prose(rng, 50_000, "bb").upper(),
        prose(rng, 4),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "language", "lang")
    predictions = collect_output_by_id(identify_language(docs, filters), "language")
    assert predictions[:5] == [("und", 0.0)] * 3 + [("cc", 0.5)] * 2
    assert [lang for lang, _ in predictions[5:]] == ["bb", "aa"]


def test_scores_correct_for_false_positives_in_saturated_filters(spark, rows):
    with setting(spark, BROADCAST_LIMIT_KEY, 4096):
        small_filters = fit_language_filters(create_df(spark, rows, SCHEMA))
    assert (
        small_filters.planes.nbytes <= 4096
        and small_filters.false_positive_rates.max() > 0.2
    )
    predictions = small_filters.predict(
        pa.array([gibberish(5000), prose(random.Random(4), 200, "bb")])
    )
    assert predictions["score"][0] < 0.05 and predictions["score"][1] > 0.9
    assert predictions["lang"][1].as_py() == "bb"


def test_handles_more_than_eight_languages_and_spilled_counts(spark, monkeypatch):
    monkeypatch.setattr(language, "GRAMS_HELD", 20)
    rng = random.Random(5)
    alphabets = [chr(0x61 + 2 * n) + chr(0x62 + 2 * n) for n in range(11)]
    train_rows = [
        (0, "".join(rng.choices(letters, k=400)), letters) for letters in alphabets * 2
    ]
    predictions = fit_language_filters(create_df(spark, train_rows, SCHEMA)).predict(
        pa.array([letters * 9 for letters in alphabets])
    )
    assert predictions["lang"].to_pylist() == alphabets


def test_drops_unknown_languages_and_fills_missing_labels(spark, rows):
    unlabelled = (100, prose(random.Random(6), 30, "bb"))
    edge_cases = [
        (101, None, "aa"),
        (102, "123", "aa"),
        (103, gibberish(300), None),
        (*unlabelled, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows + edge_cases, SCHEMA), "language"
    )
    filtered_df = filter_known_languages(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"), [*rows, (*unlabelled, "bb")]
    )


def test_predicts_undetermined_without_training_data(spark):
    docs = create_df(spark, [(1, "word", None), (2, "?", None)], SCHEMA)
    empty_filters = fit_language_filters(docs.limit(0))
    assert_rows_equal(
        identify_language(docs, empty_filters).select("language.*"), [("und", 0.0)] * 2
    )
    assert_rows_equal(filter_known_languages(docs), [(1, "word", None)])
