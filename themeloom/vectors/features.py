"""Feature weighting of packed document vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import wraps
from threading import RLock
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors, StoredVectors
from themeloom.vectors.sums import VectorSums, compute_partial_sums

Built = TypeVar("Built")


def sum_by_corpus(vectors: DocumentVectors) -> VectorSums:
    """Sum the vectors in each corpus, reporting the result as cluster 0."""

    def kernel(block: Block) -> Iterator[dict]:
        yield compute_partial_sums(block, np.zeros(len(block), np.int64))

    return vectors.sums(kernel)


def sum_by_cluster(vectors: DocumentVectors) -> VectorSums:
    """Sum the vectors by `cluster_id`; `error` is the sum of their squared norms."""

    def kernel(block: Block) -> Iterator[dict]:
        yield compute_partial_sums(
            block, block.head("cluster_id"), errors=block.sq_norms()
        )

    return vectors.sums(kernel)


def binarize(counts: DocumentVectors) -> DocumentVectors:
    """Set the value of every term present in a document to 1."""
    return counts.map(lambda block: replace(block, amounts=np.ones_like(block.amounts)))


def document_frequencies(counts: DocumentVectors) -> VectorSums:
    """Compute the document count (`size`) and each term's document frequency per corpus."""
    return sum_by_corpus(binarize(counts))


def tfidf(
    counts: DocumentVectors, doc_freqs: VectorSums, log_fn: np.ufunc = np.log
) -> DocumentVectors:
    """Compute TF-IDF as (count / document's max count) * log(document count / document frequency).

    If `doc_freqs` was computed on other documents, out-of-vocabulary terms get weight 0.
    """

    def apply_weights(block: Block, freqs: Block) -> Block:
        idf = np.zeros(len(block.terms))
        idf[freqs.columns] = log_fn(freqs.per_cell(freqs.head("size")) / freqs.values())
        max_counts = block.per_row(block.amounts, np.maximum)
        return block.scaled(np.maximum(max_counts, 1), idf)

    return counts.map(apply_weights, beside=doc_freqs)


def l2_normalize(vectors: DocumentVectors) -> DocumentVectors:
    """Scale each non-zero vector to unit L2 norm."""

    def normalize(block: Block) -> Block:
        norms = np.sqrt(block.sq_norms())
        return block.scaled(np.where(norms > 0, norms, 1.0))

    return vectors.map(normalize)


def _locked_cached_property(build: Callable[[Features], Built]) -> property:
    """Create a thread-safe cached property that is computed once, on first access."""

    @wraps(build)
    def getter(features: Features) -> Built:
        with features._lock:
            if build not in features._built:
                features._built[build] = build(features)
            return features._built[build]

    return property(getter)


class Features:
    """Document feature sets, each materialized on first access and shared across runs."""

    def __init__(self, docs: DataFrame | DocumentVectors):
        self._counts = DocumentVectors.of(docs) if isinstance(docs, DataFrame) else docs
        self._lock = RLock()
        self._built: dict[Callable, object] = {}

    @_locked_cached_property
    def counts(self) -> StoredVectors:
        """Term counts."""
        return self._counts.store()

    @_locked_cached_property
    def frequencies(self) -> VectorSums:
        """Document frequencies, counted within each corpus."""
        return document_frequencies(self.counts)

    @_locked_cached_property
    def tfidf_ln(self) -> StoredVectors:
        """TF-IDF with the natural logarithm."""
        return tfidf(self.counts, self.frequencies).store()

    @_locked_cached_property
    def tfidf_log10(self) -> StoredVectors:
        """TF-IDF with the base-10 logarithm."""
        return tfidf(self.counts, self.frequencies, np.log10).store()

    @_locked_cached_property
    def unit_tfidf(self) -> StoredVectors:
        """L2-normalized TF-IDF, which is independent of the logarithm base."""
        return l2_normalize(tfidf(self.counts, self.frequencies)).store()
