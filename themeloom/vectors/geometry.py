"""Pairwise distances and similarities between a model's centroids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from themeloom.functions.distances import TIE_TOLERANCE
from themeloom.operators.joins import with_join_hint
from themeloom.vectors.points import Points
from themeloom.vectors.sums import (
    KEY_SCHEMA,
    KEY_COLUMNS,
    LocalSums,
    ShardedSums,
    VectorSums,
)


def centroid_dot_products(centroids: VectorSums) -> np.ndarray:
    """Return the pairwise dot products (Gram matrix) of the centroids, in `heads()` order."""
    sizes = centroids.heads()["size"].to_numpy(np.float64)
    if isinstance(centroids, LocalSums):
        products = centroids.block.dots(centroids.block)
    else:
        products = _sum_outer_products(centroids)
    return products / np.outer(sizes, sizes)


def make_sq_distance_fn(centroids: VectorSums) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping a few `heads()` indices to squared distances to all centroids."""
    heads = centroids.heads()
    sizes = heads["size"].to_numpy(np.float64)
    sq_norms = heads["sq_total"].to_numpy() / (sizes * sizes)
    cells = None if isinstance(centroids, LocalSums) else _cells_by_slot(centroids)

    def compute_sq_distances(indices: np.ndarray) -> np.ndarray:
        if cells is None:
            products = centroids.block.dots(centroids.block.take(indices))
        else:
            products = _dot_products_by_join(cells, indices, len(heads))
        products /= np.outer(sizes[indices], sizes)
        distances = np.add.outer(sq_norms[indices], sq_norms) - 2 * products
        distances[np.arange(len(indices)), indices] = 0.0
        return np.where(distances < TIE_TOLERANCE, 0.0, distances)

    return compute_sq_distances


def _cells_by_slot(centroids: ShardedSums) -> DataFrame:
    """Return (slot, term, total) rows, where `slot` is the sum's row index in `heads()`."""
    heads = centroids.heads()[KEY_COLUMNS].reset_index(names="slot")
    slots = centroids.spark.createDataFrame(
        pa.Table.from_pandas(heads), f"slot int, {KEY_SCHEMA}"
    )
    return centroids.cells.join(with_join_hint(slots), KEY_COLUMNS).select(
        "slot", "term", "total"
    )


def _dot_products_by_join(
    cells: DataFrame, query_slots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute dot products between the sums in a few `query_slots` and all sums."""
    unique_slots, inverse = np.unique(query_slots, return_inverse=True)
    query = cells.where(col("slot").isin(unique_slots.tolist())).toDF(
        "asked", "term", "factor"
    )
    dot = F.sum(col("total") * col("factor"))
    result = (
        cells.join(query.hint("merge"), "term")
        .groupBy("asked", "slot")
        .agg(dot)
        .toArrow()
    )
    left, right, values = (column.to_numpy() for column in result.columns)
    products = np.zeros((len(unique_slots), n_slots))
    products[np.searchsorted(unique_slots, left), right] = values
    return products[inverse]


def _sum_outer_products(centroids: ShardedSums) -> np.ndarray:
    """Treat each term as a vector with one value per centroid, and sum the outer products."""
    heads = centroids.heads()
    per_term = (
        _cells_by_slot(centroids)
        .groupBy("term")
        .agg(map_from_entries(collect_list(struct("slot", "total"))).alias("totals"))
    )
    features = transform(
        array_repeat(lit(0.0), len(heads)),
        lambda zero, slot: coalesce(try_element_at("totals", slot), zero),
    )
    term_vectors = per_term.select(
        xxhash64("term").alias("doc_id"), features.alias("features")
    )
    return Points.of(term_vectors, len(heads)).total(lambda matrix: matrix.T @ matrix)


def pairwise_sq_distances(gram: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from a Gram matrix. The result is exactly symmetric."""
    sq_norms = np.diag(gram)
    distances = np.add.outer(sq_norms, sq_norms) - (gram + gram.T)
    return np.where(distances < TIE_TOLERANCE, 0.0, distances)


def pairwise_cosine_similarities(gram: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities from a Gram matrix, using 0 for zero vectors."""
    norms = np.sqrt(np.diag(gram))
    scale = np.outer(norms, norms)
    return np.divide(gram, scale, out=np.zeros(gram.shape), where=scale > 0)
