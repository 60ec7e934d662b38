"""Tests for packing documents into blocks with bounded memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from themeloom.vectors import packing
from themeloom.vectors.block import Block


def test_packing_large_batch_bounds_block_size_and_peak_memory():
    n_docs, n_tokens = 8000, 8_000_000
    words = pa.array([f"w{i}" for i in range(5000)])
    tokens = words.take(np.random.default_rng(1).zipf(1.3, n_tokens) % len(words))
    terms = packing.list_column(tokens, n_docs)
    batch = pa.record_batch(
        {"doc_id": range(n_docs), "corpus": [""] * n_docs, "terms": terms}
    )
    tracemalloc.start()
    try:
        block_sizes = [block.amounts.sum() for block in packing.pack(iter([batch]))]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        sum(block_sizes) == n_tokens and max(block_sizes) < 1.1 * packing.BLOCK_TOKENS
    )
    assert peak_bytes < 60_000_000


@pytest.mark.parametrize("weighted", [False, True])
def test_sliced_packing_matches_unsliced_block(monkeypatch, weighted):
    docs = [["b", "a", "b"], [], None, ["é", "", "a", "z", "z"], [], ["c"]]
    metadata = {"doc_id": range(len(docs)), "corpus": [""] * len(docs)}
    list_columns = {"terms": pa.array(docs)}
    if weighted:
        list_columns["weights"] = pa.array(
            [terms and [0.5] * len(terms) for terms in docs]
        )
    monkeypatch.setattr(packing, "SLICE_TOKENS", 2)
    (block,) = packing.pack(iter([pa.record_batch({**metadata, **list_columns})]))
    expected = Block.from_lists(pa.record_batch(metadata), *list_columns.values())
    assert (block.heads, block.terms, block.lists()) == (
        expected.heads,
        expected.terms,
        expected.lists(),
    )
