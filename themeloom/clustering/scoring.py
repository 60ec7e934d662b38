"""Document-to-centroid distances and nearest-centroid assignment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from themeloom.functions.distances import TIE_TOLERANCE
from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.packing import list_column
from themeloom.vectors.sums import VectorSums

# Bounds per-task memory regardless of the number of clusters.
MAX_DISTANCES_AT_ONCE = 8_000_000

CANDIDATE_SCHEMA = StructType(
    [
        StructField("run", LongType()),
        StructField("cluster_id", LongType()),
        StructField("sq_dist", DoubleType()),
    ]
)


def sq_distances(block: Block, centroids: Block) -> np.ndarray:
    """Compute the (n_centroids, n_docs) squared distances as |x|^2 - 2 dot(x, c) + |c|^2."""
    sizes = centroids.head("size").astype(np.float64)[:, None]
    sq_norms = centroids.head("sq_total")[:, None] / (sizes * sizes)
    distances = block.sq_norms() - 2 * block.dots(centroids) / sizes + sq_norms
    distances[distances < TIE_TOLERANCE] = 0.0
    return distances


def nearest(block: Block, centroids: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each document's nearest centroid and the squared distance to it.

    Ties are broken by the lowest row index.
    """
    if len(block) > 1 and len(block) * len(centroids) > MAX_DISTANCES_AT_ONCE:
        halves = np.array_split(np.arange(len(block)), 2)
        indices, sq_dists = zip(
            *(nearest(block.take(half), centroids) for half in halves)
        )
        return np.concatenate(indices), np.concatenate(sq_dists)
    distances = sq_distances(block, centroids)
    indices = np.argmax(distances <= distances.min(axis=0) + TIE_TOLERANCE, axis=0)
    return indices, distances[indices, np.arange(len(block))]


def _build_candidate_lists(
    centroids: Block, indices: np.ndarray, distances: np.ndarray
) -> pa.ListArray:
    """Build lists of `CANDIDATE_SCHEMA` structs from two matrices with one row per document."""
    heads = centroids.heads.select(["run", "cluster_id"]).take(indices.ravel())
    candidates = pa.StructArray.from_arrays(
        [*heads.columns, distances.ravel()], CANDIDATE_SCHEMA.names
    )
    return list_column(candidates, len(indices))


def all_distances(vectors: DocumentVectors, centroids: VectorSums) -> DataFrame:
    """Add `candidates` to each document: (run, cluster_id, sq_dist) per centroid, in order."""

    def compute_candidates(block: Block, model: Block) -> dict:
        indices = np.tile(np.arange(len(model)), (len(block), 1))
        return {
            "candidates": _build_candidate_lists(
                model, indices, sq_distances(block, model).T
            )
        }

    field = StructField("candidates", ArrayType(CANDIDATE_SCHEMA))
    return vectors.with_columns(compute_candidates, [field], centroids)


def nearest_per_run(vectors: DocumentVectors, centroids: VectorSums) -> DataFrame:
    """Add `choices` to each document: its nearest centroid's (run, cluster_id, sq_dist) per run."""

    def find_nearest(block: Block, model: Block) -> dict:
        run_offsets = np.unique(model.head("run"), return_index=True)[1]
        indices = np.empty((len(block), len(run_offsets)), np.int64)
        distances = np.empty(indices.shape)
        for run_index, run_model in enumerate(model.split("run")):
            indices[:, run_index], distances[:, run_index] = nearest(block, run_model)
        return {
            "choices": _build_candidate_lists(model, indices + run_offsets, distances)
        }

    field = StructField("choices", ArrayType(CANDIDATE_SCHEMA))
    return vectors.with_columns(find_nearest, [field], centroids)


def assign(vectors: DocumentVectors, centroids: VectorSums) -> DataFrame:
    """Return one row per document and run: pass-through columns, run, cluster_id and sq_dist."""
    nearest_df = nearest_per_run(vectors, centroids)
    return nearest_df.select(*vectors.head_schema.names, inline("choices"))


def with_cluster_labels(
    vectors: DocumentVectors, centroids: VectorSums, name: str
) -> DocumentVectors:
    """Add the column `name` with the id of each vector's nearest centroid."""

    def add_labels(block: Block, model: Block) -> Block:
        if len(model) == 0:
            return block.take(np.arange(0))
        return block.with_heads(
            **{name: model.head("cluster_id")[nearest(block, model)[0]]}
        )

    return vectors.map(add_labels, centroids, [StructField(name, LongType())])
