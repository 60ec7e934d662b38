"""Centroid initialization for K-Means.

Sampling depends only on the seed and the document ids, never on the partitioning. Documents are
ranked without their vectors, which are fetched only for the selected ids.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from themeloom.clustering.lloyd import average
from themeloom.clustering.scoring import nearest
from themeloom.operators.ranking import sample_sort_key, top_per_large_group
from themeloom.vectors.block import Block
from themeloom.vectors.documents import StoredVectors
from themeloom.vectors.geometry import make_sq_distance_fn
from themeloom.vectors.hashing import uniform
from themeloom.vectors.sums import (
    PARTIAL_SCHEMA,
    LocalSums,
    VectorSums,
    compute_partial_sums,
)

PRIORITY_FIELD = StructField("priority", DoubleType())
SEED_CANDIDATE_SCHEMA = StructType(
    [
        PARTIAL_SCHEMA["corpus"],
        StructField("doc_id", LongType()),
        PARTIAL_SCHEMA["error"],
    ]
).add(PRIORITY_FIELD)
# k-means|| samples OVERSAMPLING * n_clusters candidates per pass.
OVERSAMPLING = 2
OVERSAMPLING_PASSES = 2


@dataclass(frozen=True)
class Draw:
    """Initialization settings for one run: the number of centroids and the random seed."""

    n_clusters: int
    seed: int


def random_seed() -> int:
    """Generate a random seed. Fixing it before sampling keeps task retries consistent."""
    return secrets.randbits(63)


def init_random_centroids(
    vectors: StoredVectors, configs: Sequence[Draw]
) -> VectorSums:
    """Initialize run `i` of each corpus with the documents `sample_ids` picks for `configs[i]`."""
    seeds = [str(cfg.seed) for cfg in configs]
    counts = [cfg.n_clusters for cfg in configs]
    doc_runs = vectors.documents().select(
        "corpus", "doc_id", posexplode(lit(seeds)).alias("run", "seed")
    )
    keyed = doc_runs.withColumn("key", sample_sort_key("doc_id", col("seed")))
    ranked = top_per_large_group(
        keyed, ["corpus", "run"], ["key"], max(counts), "place"
    )
    sampled = ranked.where(col("place") <= get(lit(counts), "run"))
    return _to_centroids(vectors, sampled.withColumn("error", lit(0.0)), first_id=0)


def sample_distant_documents(
    vectors: StoredVectors, centroids: VectorSums, count: int, seed: int, first_id: int
) -> VectorSums:
    """Sample documents per corpus, weighted by squared distance to the nearest centroid.

    Sampled documents get cluster ids starting at `first_id`, with that distance as their `error`.
    Documents that coincide with a centroid are never sampled.
    """

    def select_candidates(block: Block, model: Block) -> Block:
        distances = nearest(block, model)[1]
        # Weighted sampling: keep the smallest exponential variates, using the distances as rates.
        variates = -np.log(uniform(block.head("doc_id"), seed, first_id, block.corpus))
        with np.errstate(divide="ignore"):
            priorities = variates / distances
        rows = np.argsort(priorities)[: min(count, np.count_nonzero(distances))]
        return block.with_heads(error=distances, priority=priorities).take(rows)

    def emit_candidate_vectors(block: Block, model: Block) -> Iterator[dict]:
        best = select_candidates(block, model)
        sums = compute_partial_sums(
            best, np.arange(len(best)), errors=best.head("error")
        )
        yield {**sums, "priority": best.head("priority")}

    # A small corpus has few enough candidates to collect with their vectors, which saves a pass.
    schema = StructType([*PARTIAL_SCHEMA, PRIORITY_FIELD])
    collected = vectors.collect_if_small(emit_candidate_vectors, schema, centroids)
    if collected is not None:
        corpus_priorities = (
            collected.select(["corpus", "priority"])
            .to_pandas()
            .groupby("corpus")["priority"]
        )
        ranks = corpus_priorities.rank(method="first").to_numpy(np.int64)
        collected = collected.drop_columns("cluster_id").append_column(
            "cluster_id", [ranks + first_id - 1]
        )
        return LocalSums(vectors.spark, collected.filter(ranks <= count))

    ids = vectors.rows(
        lambda *args: [select_candidates(*args).head_columns()],
        SEED_CANDIDATE_SCHEMA,
        centroids,
    )
    sampled = top_per_large_group(ids, ["corpus"], ["priority"], count, "place")
    return _to_centroids(vectors, sampled.withColumn("run", lit(0)), first_id)


def oversample_candidates(
    vectors: StoredVectors, config: Draw, count: int
) -> VectorSums:
    """Sample initial centroids using `config`, then add up to `count` distant documents per pass."""
    candidates = init_random_centroids(vectors, [config])
    for pass_idx in range(OVERSAMPLING_PASSES):
        sampled = sample_distant_documents(
            vectors,
            candidates,
            count,
            config.seed,
            config.n_clusters + pass_idx * count,
        )
        candidates = VectorSums.added([candidates, sampled])
    return candidates


def init_parallel_centroids(vectors: StoredVectors, draw: Draw) -> VectorSums:
    """Initialize centroids for a single corpus with k-means|| (Bahmani et al., 2012).

    A few passes oversample distant documents. Each candidate is then replaced by the mean of its
    assigned documents, and k-means++, weighted by cluster size, selects among those means.
    """
    oversampled = oversample_candidates(
        vectors, Draw(1, draw.seed), OVERSAMPLING * draw.n_clusters
    )
    candidates = average(vectors, oversampled)
    heads = candidates.heads()
    sizes = heads["size"].to_numpy()
    if len(heads) <= draw.n_clusters:
        selected = np.argsort(-sizes, kind="stable")
    else:
        selected = spread_out(make_sq_distance_fn(candidates), sizes, draw)
    return candidates.renamed(
        heads.iloc[selected].assign(cluster_id=range(len(selected)))
    )


def spread_out(
    sq_distances: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, draw: Draw
) -> list[int]:
    """Run greedy k-means++ over weighted points and return the selected indices.

    `sq_distances` returns the squared distances from the given candidates to all points.
    """
    rng = np.random.default_rng(abs(draw.seed))
    n_trials = 2 + int(np.log(draw.n_clusters))
    selected = [int(rng.choice(len(weights), p=weights / weights.sum()))]
    (min_sq_dists,) = sq_distances(np.array(selected))
    while (
        len(selected) < draw.n_clusters and (cost := weights * min_sq_dists).sum() > 0
    ):
        candidates = rng.choice(len(weights), n_trials, p=cost / cost.sum())
        trial_sq_dists = np.minimum(min_sq_dists, sq_distances(candidates))
        best = np.argmin(trial_sq_dists @ weights)
        selected.append(int(candidates[best]))
        min_sq_dists = trial_sq_dists[best]
    return selected


def _to_centroids(
    vectors: StoredVectors, sampled: DataFrame, first_id: int
) -> VectorSums:
    """Fetch vectors for (corpus, doc_id, run, place, error), numbered from `first_id` by rank."""

    def kernel(block: Block) -> Iterator[dict]:
        for group in block.split("run"):
            yield compute_partial_sums(
                group,
                group.head("cluster_id"),
                group.head("run")[0],
                group.head("error"),
            )

    cluster_id = (col("place").cast("long") + first_id - 1).alias("cluster_id")
    assignments = sampled.select("corpus", "doc_id", "run", cluster_id, "error")
    return vectors.picked(assignments).sums(kernel)
