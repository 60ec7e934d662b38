"""Dimensionality reduction from vocabulary-sized vectors to low-dimensional dense vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull
from pyspark.sql.types import ArrayType, FloatType, StructField

from themeloom.operators.ranking import top_per_large_group
from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import Features, tfidf
from themeloom.vectors.hashing import digest
from themeloom.vectors.packing import list_column
from themeloom.vectors.points import DOUBLE_ARRAY_TYPE, Points

# A projection is split into bands. One byte of a term's digest sets its bucket and sign in a band.
BAND_WIDTH = 32
MAX_BANDS = 16


def frequent_term_tfidf(features: Features, n_terms: int) -> tuple[list[str], Points]:
    """Return the top terms by document frequency and the base-10 TF-IDF vectors over them.

    Ties are broken by code point order.
    """
    doc_freqs = features.frequencies.means().where(isnotnull("term"))
    top_terms = top_per_large_group(
        doc_freqs, [], [desc("total"), "term"], n_terms, "place"
    )
    terms = [term for _, term in sorted(top_terms.select("place", "term").collect())]
    return terms, tfidf(features.counts, features.frequencies, np.log10).dense(terms)


def principal_coordinates(points: Points, n_components: int) -> DataFrame:
    """Project centred points onto the top principal components; return (doc_id, coordinates).

    Each component is signed so that its first entry of largest magnitude is positive. Components
    beyond the input dimension yield 0.
    """

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return augmented.T @ augmented

    sums = points.total(compute_moments)
    count = max(sums[0, 0], 1.0)
    mean = sums[0, 1:] / count
    eigenvectors = np.linalg.eigh(
        sums[1:, 1:] / count - np.outer(mean, mean)
    ).eigenvectors
    components = np.zeros((n_components, points.width))
    for i, component in enumerate(eigenvectors.T[::-1][:n_components]):
        components[i] = component * np.sign(
            component[np.argmax(np.abs(component).round(12))]
        )

    def project(matrix: np.ndarray) -> dict:
        # Unlike BLAS, einsum computes every row the same way, so equal points stay bit-identical.
        coordinates = np.einsum("pw,aw->pa", matrix - mean, components)
        return {"coordinates": list_column(coordinates.ravel(), len(matrix))}

    return points.with_columns(project, [StructField("coordinates", DOUBLE_ARRAY_TYPE)])


def random_projection(vectors: DocumentVectors, width: int, seed: int) -> DataFrame:
    """Return (doc_id, reduced) rows of dimension `width` that approximately preserve distances.

    This is the sparse Johnson-Lindenstrauss transform (Kane and Nelson, 2014). The projection
    matrix is derived from term hashes, so it is never stored and needs no vocabulary.
    """
    n_bands, remainder = divmod(width, BAND_WIDTH)
    if remainder or not 1 <= n_bands <= MAX_BANDS:
        raise ValueError(
            f"width must be a multiple of {BAND_WIDTH} up to {BAND_WIDTH * MAX_BANDS}"
        )

    def project(block: Block) -> dict:
        digests = b"".join(digest(seed, term) for term in block.terms.to_pylist())
        hash_codes = np.frombuffer(digests, np.uint8).reshape(-1, MAX_BANDS)
        row_offsets = block.per_cell(np.arange(len(block)) * BAND_WIDTH)
        values, bands = block.values(), []
        for band in range(n_bands):
            code = hash_codes[:, band][block.columns]
            signed = np.where(code < 128, values, -values)
            sums = np.bincount(
                row_offsets + code % BAND_WIDTH, signed, len(block) * BAND_WIDTH
            )
            bands.append(sums.reshape(len(block), BAND_WIDTH))
        reduced = (np.hstack(bands) / np.sqrt(n_bands)).astype(np.float32)
        return {"reduced": list_column(reduced.ravel(), len(block))}

    field = StructField("reduced", ArrayType(FloatType()))
    return vectors.with_columns(project, [field]).select("doc_id", "reduced")
