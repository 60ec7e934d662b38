"""Lloyd's K-Means: assign each document to its nearest centroid, then recompute the means.

A single pass over the documents covers all corpora and runs of the given centroids. Members are
pre-aggregated within each partition, so a cluster holding most of the corpus causes no data skew.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import TypeVar

import numpy as np

from themeloom.clustering.scoring import nearest
from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors, StoredVectors
from themeloom.vectors.hashing import uniform
from themeloom.vectors.sums import VectorSums, compute_partial_sums

# Early-stopping threshold on the relative decrease in error per iteration.
TOLERANCE = 1e-4

Step = TypeVar("Step")


@dataclass(frozen=True)
class Sample:
    """A random fraction of the documents; each `salt` gives an independent sample."""

    fraction: float
    salt: object

    def of(self, block: Block) -> Block:
        """Filter the block to the sampled documents."""
        is_sampled = uniform(block.head("doc_id"), self.salt) < self.fraction
        return block.take(np.flatnonzero(is_sampled))


# Samples keyed by run number, for runs that train on a subset of the documents.
Samples = Mapping[int, Sample]
NO_SAMPLES: Samples = {}


def average(
    vectors: DocumentVectors, centroids: VectorSums, samples: Samples = NO_SAMPLES
) -> VectorSums:
    """Run one K-Means iteration. Empty clusters are dropped; the others keep their ids."""

    def kernel(block: Block, model: Block) -> Iterator[dict]:
        for run_model in model.split("run"):
            run = int(run_model.head("run")[0])
            docs = samples[run].of(block) if run in samples else block
            indices, errors = nearest(docs, run_model)
            yield compute_partial_sums(
                docs, run_model.head("cluster_id")[indices], run, errors
            )

    return vectors.sums(kernel, beside=centroids)


def iterate_until_converged(
    step: Callable[[VectorSums], VectorSums], start: VectorSums, tolerance: float = 0.0
) -> Iterator[VectorSums]:
    """Yield the centroids after each `step`, ending with the first whose membership is unchanged.

    Further iterations would be identical, so stopping there does not affect the result. A positive
    `tolerance` stops earlier, once no model's relative error decrease in an iteration exceeds it.
    """
    previous = step(start)
    yield previous
    while True:
        current = step(previous)
        yield current
        if current.membership == previous.membership:
            return
        if (
            tolerance
            and (
                _errors_per_run(current) >= _errors_per_run(previous) * (1 - tolerance)
            ).all()
        ):
            return
        previous = current


def _errors_per_run(centroids: VectorSums) -> np.ndarray:
    return centroids.heads().groupby(["corpus", "run"])["error"].sum().to_numpy()


def iterate_kmeans(
    vectors: StoredVectors,
    start: VectorSums,
    iterations: int,
    tolerance: float = 0.0,
    samples: Samples = NO_SAMPLES,
) -> Iterator[VectorSums]:
    """Yield the centroids after each of up to `iterations` steps; see `iterate_until_converged`."""
    with vectors.cached() as cached_vectors:
        steps = iterate_until_converged(
            lambda centroids: average(cached_vectors, centroids, samples),
            start,
            tolerance,
        )
        yield from islice(steps, iterations)


def last(steps: Iterator[Step], start: Step) -> Step:
    """Exhaust `steps` and return the last item, or `start` if it is empty."""
    final = deque(steps, maxlen=1)
    return final[0] if final else start


def fit(
    vectors: StoredVectors,
    start: VectorSums,
    iterations: int,
    tolerance: float = 0.0,
    samples: Samples = NO_SAMPLES,
) -> VectorSums:
    """Run `iterate_kmeans` and return the final centroids."""
    return last(iterate_kmeans(vectors, start, iterations, tolerance, samples), start)


def update_centroids_online(
    vectors: DocumentVectors, centroids: VectorSums
) -> VectorSums:
    """Update each centroid to the running mean of all documents assigned to it (online K-Means)."""
    return VectorSums.added([centroids, average(vectors, centroids)])


def fit_minibatch(
    vectors: StoredVectors, start: VectorSums, steps: int, fraction: float, seed: int
) -> VectorSums:
    """Fit mini-batch K-Means (Sculley, 2010), using a new random sample of documents per step.

    All batches are stored in a single pass, so each step reads only its own batch.
    """
    centroids = start
    for batch in vectors.store_parts(
        [Sample(fraction, (seed, step)).of for step in range(steps)]
    ):
        centroids = update_centroids_online(batch, centroids)
    return centroids
