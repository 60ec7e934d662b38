"""Test pre-tokenization against a regex, BPE encoding against tiktoken, and lossless decoding."""

import base64
import hashlib
import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_output_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.llm import bpe, jobs
from themeloom.llm.pretokenizer import find_piece_starts
from themeloom.llm.ragged import Ragged

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"'''  \n\t\x1c\x85\xa0strevmldS1½é中😀!\u0301",
    "aa" * 30,
    "=" * 70,
    "<|endoftext|>",
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=20
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(text_batches)
def test_pretokenizer_matches_regex_boundaries(texts):
    starts = find_piece_starts(Ragged.from_bytes(pa.array(texts, pa.string())))
    pieces = [regex.findall(PATTERN, text) for text in texts]
    lengths = [len(piece.encode()) for text_pieces in pieces for piece in text_pieces]
    assert starts.values.tolist() == list(accumulate(lengths, initial=0))[:-1]
    assert starts.sizes.tolist() == list(map(len, pieces))


@settings(deadline=None, database=None, max_examples=40)
@given(text_batches, st.lists(st.text(), max_size=20))
def test_encoding_matches_tiktoken(
    vocabulary, library, edge_case_texts, arbitrary_texts
):
    texts = edge_case_texts + arbitrary_texts
    ids = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))["ids"]
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids)["bytes"].to_pylist() == [
        text.encode() for text in texts
    ]


def test_cache_is_bounded_and_does_not_affect_encoding(
    vocabulary, library, sample, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 500)
    encoder = bpe.Encoder(vocabulary)
    texts = sample.table("documents")["text"].to_pylist()
    for batch in (texts[:20], texts[10:40]):
        ids = encoder.encode(pa.array(batch))["ids"]
        assert ids.to_pylist() == list(map(library.encode_ordinary, batch))
        assert len(encoder.cached_ids) == len(vocabulary.tokens) + 500


def test_edge_cases_round_trip_with_correct_offsets(spark, vocabulary, library):
    texts = EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(documents(spark, texts), "tokens", "decoded")
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_output_by_id(decoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]
    for text, (ids, offsets) in zip(texts, collect_output_by_id(decoded_df, "tokens")):
        assert ids == library.encode_ordinary(text or "")
        lengths = map(len, library.decode_tokens_bytes(ids))
        assert offsets == list(accumulate(lengths, initial=0))[:-1]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(vocabulary):
    id_lists = pa.array([None, [], [10**6]], pa.list_(pa.int32()))
    assert vocabulary.decode(id_lists[:2])["bytes"].to_pylist() == [b"", b""]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        vocabulary.decode(id_lists)


def test_job_digests_match_tiktoken(spark, sample, library):
    def build_expected_row(row):
        ids = library.encode_ordinary(row["text"])
        payloads = ",".join(map(str, ids)), row["text"]
        hashes = [hashlib.sha256(payload.encode()).hexdigest() for payload in payloads]
        return row["doc_id"], len(ids), *hashes

    assert_rows_equal(
        jobs.token_round_trip(spark, sample.dir),
        map(build_expected_row, sample.rows("documents")),
    )
