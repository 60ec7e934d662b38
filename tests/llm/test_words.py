"""Test the vectorized text kernels against plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.made_up import create_df
from themeloom.llm.frames import make_batch_udf, join_labels, sanitize_text
from themeloom.llm.ragged import chunk_slices
from themeloom.llm.words import (
    tokenize_alphanumeric,
    build_shingles,
    tokenize_whitespace,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "“",
    "-",
    "1",
    "abcdefgh",
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=8
)


def assert_hashes_one_to_one(hashes, expected):
    items = [item for row in expected for item in row]
    assert hashes.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(hashes.values, items)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(text_batches, st.integers(1, 4))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    starts = [range(max(len(tokens) - width + 1, bool(tokens))) for tokens in tokenized]
    expected = [
        [tuple(tokens[i : i + width]) for i in offsets]
        for tokens, offsets in zip(tokenized, starts)
    ]
    sliced = pa.array(["skipped", *texts])[1:]
    assert_hashes_one_to_one(
        build_shingles(tokenize_whitespace(sliced), width), expected
    )


@settings(deadline=None, database=None)
@given(text_batches)
def test_tokenize_alphanumeric_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert_hashes_one_to_one(
        tokenize_alphanumeric(pa.array(texts, pa.string())), expected
    )


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    sizes = np.array([4, 4, 4, 90, 0, 1])
    assert list(chunk_slices(sizes, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(chunk_slices(np.array([], int))) == []


def test_invalid_utf8_is_sanitized_before_batch_udf(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_text = unhex(lit("61FF62")).cast("string")
    identity_udf = make_batch_udf(
        lambda texts: {"text": texts.to_pylist()}, "text string"
    )
    assert (
        spark.range(1)
        .select(identity_udf(sanitize_text(invalid_text))["text"])
        .first()[0]
        == "a\ufffdb"
    )


def test_join_labels_drops_conflicting_and_invalid_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (3, None),
        (None, 1),
        (4, 7),
    ]
    labels = create_df(spark, label_rows, "doc_id long, label long")
    assert sorted(join_labels(spark.range(6).toDF("doc_id"), labels).collect()) == [
        (0, 1),
        (3, 0),
    ]
