"""K-Means with per-iteration checkpoints, so an interrupted run loses at most one iteration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from themeloom.clustering import lloyd
from themeloom.clustering.seeding import Draw, init_random_centroids
from themeloom.sources.files import (
    list_completed_numbers,
    numbered_path,
    write_numbered,
)
from themeloom.vectors.documents import StoredVectors
from themeloom.vectors.sums import VectorSums


def fit_with_checkpoints(
    spark: SparkSession,
    vectors: StoredVectors,
    init_config: Draw,
    iterations: int,
    checkpoint_dir: str,
) -> VectorSums:
    """Fit K-Means centroids, resuming from the latest complete checkpoint up to `iterations`.

    Partially written checkpoints are ignored. Paths under `checkpoint_dir` are keyed by
    `init_config` and a fingerprint of the vectors, so a changed corpus starts from scratch.
    """
    run_dir = f"{checkpoint_dir}/corpus={vectors.fingerprint()}/seed={init_config.seed}/clusters={init_config.n_clusters}"
    completed = list_completed_numbers(spark, run_dir, "iteration")
    last_completed = max(
        (iteration for iteration in completed if iteration <= iterations), default=0
    )
    if last_completed:
        initial = VectorSums.from_stored(
            spark.read.parquet(numbered_path(run_dir, "iteration", last_completed))
        )
    else:
        initial = init_random_centroids(vectors, [init_config])

    centroids = initial
    for iteration, centroids in enumerate(
        lloyd.iterate_kmeans(vectors, initial, iterations - last_completed),
        last_completed + 1,
    ):
        write_numbered(centroids.partials(), run_dir, "iteration", iteration)
    return centroids
