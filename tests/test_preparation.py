"""Tests for text cleaning, tokenization and reading text corpora."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import assert_rows_equal, setting
from themeloom.functions.arrays import item_counts
from themeloom.functions.text import clean_words, line_terms
from themeloom.sources.corpus import read_text_corpus

# Edge-case characters: whitespace variants, accents, non-Latin scripts and symbols.
EDGE_CASE_CHARS = " \t\n\x0b\x0c\r\x1c\x85\xa0 ́aBIİıßΣσ_7½²Ⅷ味😀'.-\\"


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


def test_clean_words_strips_punctuation_and_lowercases(spark):
    texts = ["Don't  STOP", "so...far", "café café", "a\xa0b", "?!", None]
    expected = [["dont", "stop"], ["sofar"], ["café", "cafe"], ["ab"], [], []]
    assert apply_to_texts(spark, clean_words, texts) == expected


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert apply_to_texts(spark, clean_words, ["IRIS CAFÉ"]) == [["iris", "café"]]
    finally:
        locale.setDefault(original_locale)


def test_line_terms_drops_only_trailing_empty_terms(spark):
    lines = ["a  b ", " a", "", "   ", "a\t "]
    assert apply_to_texts(spark, line_terms, lines) == [
        ["a", "", "b"],
        ["", "a"],
        [""],
        [],
        ["a\t"],
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=20, max_size=60))
def test_text_functions_match_python_reference(spark, texts):
    assert apply_to_texts(spark, clean_words, texts) == [
        brute_force.words(text) for text in texts
    ]
    actual = apply_to_texts(spark, lambda text: item_counts(line_terms(text)), texts)
    expected = brute_force.counts(dict(enumerate(map(brute_force.line_terms, texts))))
    assert actual == [sorted(counts.items()) for counts in expected.values()]


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", str(text))
            else None
        )
    except ValueError:
        return None


def test_line_ids_are_contiguous_across_files_and_splits(
    spark, tmp_path, any_model_size
):
    lines = [f"line {i} é" if i % 7 else "" for i in range(300)]
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]), encoding="utf-8")
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n", encoding="utf-8")
    (tmp_path / "empty.txt").touch()
    with setting(spark, "spark.sql.files.maxPartitionBytes", 256):
        assert_rows_equal(read_text_corpus(spark, str(tmp_path)), enumerate(lines))
