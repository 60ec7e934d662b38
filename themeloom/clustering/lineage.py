"""Per-period topic detection and topic lineage across consecutive periods.

A fixed cluster count would group unrelated topics in one period and separate them in the next,
producing spurious merge and split events. Each period is therefore over-clustered, and similar
clusters are then merged into topics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from themeloom.clustering import lloyd
from themeloom.clustering.seeding import Draw, oversample_candidates
from themeloom.operators.summaries import get_top_terms
from themeloom.runtime import materialize
from themeloom.vectors.documents import StoredVectors
from themeloom.vectors.geometry import (
    pairwise_cosine_similarities,
    centroid_dot_products,
)
from themeloom.vectors.sums import VectorSums

LINK_SCHEMA = (
    "from_period string, from_cluster bigint, to_period string, to_cluster bigint, "
    "similarity double"
)


def find_topics(
    vectors: StoredVectors, init_config: Draw, iterations: int, min_cosine: float
) -> VectorSums:
    """Find the topics in each corpus of unit-length vectors, regardless of their number or size.

    Each corpus starts with `init_config.n_clusters` clusters. While the number of topics left after
    merging exceeds half the cluster count, the corpus is reclustered with twice as many clusters.
    """
    results = []
    pending_vectors = vectors
    n_clusters = init_config.n_clusters
    while True:
        # Half of the initial centroids are far from the rest, so small topics also get a cluster.
        initial = oversample_candidates(
            pending_vectors,
            Draw(-(-n_clusters // 2), init_config.seed),
            -(-n_clusters // 4),
        )
        topics = merge_similar_clusters(
            lloyd.fit(pending_vectors, initial, iterations, lloyd.TOLERANCE), min_cosine
        )
        heads = topics.heads()
        needs_more_clusters = (
            2 * heads.groupby("corpus")["size"].transform("size") > n_clusters
        )
        results.append(topics.renamed(heads[~needs_more_clusters]))
        if not needs_more_clusters.any():
            return lloyd.fit(
                vectors, VectorSums.added(results), iterations, lloyd.TOLERANCE
            )
        pending_vectors = vectors.of_corpora(
            heads["corpus"][needs_more_clusters].unique()
        )
        n_clusters = 2 * n_clusters


def merge_similar_clusters(centroids: VectorSums, min_cosine: float) -> VectorSums:
    """Merge each corpus's similar clusters into topics, numbered by descending size.

    Single-document topics are dropped unless the corpus has no larger topic. The next K-Means
    iteration reassigns their documents to the nearest remaining topic.
    """
    dot_products = centroid_dot_products(centroids)
    heads = centroids.heads()
    for _, corpus_heads in heads.groupby("corpus"):
        labels = _agglomerate_clusters(
            dot_products[np.ix_(corpus_heads.index, corpus_heads.index)],
            corpus_heads["size"],
            min_cosine,
        )
        sizes = (
            corpus_heads["size"]
            .groupby(labels)
            .sum()
            .sort_values(ascending=False, kind="stable")
        )
        retained_labels = sizes.index[sizes >= min(2, sizes.max())]
        heads.loc[corpus_heads.index, "cluster_id"] = retained_labels.get_indexer(
            labels
        )
    return centroids.renamed(heads[heads["cluster_id"] >= 0])


def _agglomerate_clusters(
    dot_products: np.ndarray, sizes: pd.Series, min_cosine: float
) -> np.ndarray:
    """Repeatedly merge the two groups with the most similar means; return each cluster's label.

    The norm of a small cluster's mean is inflated by noise terms in individual documents. Norms are
    therefore estimated only from dot products between distinct members; otherwise small clusters
    would have low similarity to every other cluster.
    """
    sizes = sizes.to_numpy(np.float64, copy=True)
    dot_products = dot_products * np.outer(sizes, sizes)
    labels = np.arange(len(sizes))
    while True:
        sq_norms = np.diag(dot_products)
        corrected_sq_norms = np.maximum(
            (sq_norms - sizes) * sizes / np.maximum(sizes - 1, 1), 0
        )
        corrected_products = dot_products + np.diag(
            np.where(sizes > 1, corrected_sq_norms - sq_norms, 0)
        )
        similarities = np.triu(
            pairwise_cosine_similarities(corrected_products.clip(0)), 1
        )
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[target, source] <= min_cosine:
            return labels
        labels[labels == source] = target
        for totals in (sizes, dot_products, dot_products.T):
            totals[target] += totals[source]
            totals[source] = 0


def lineage_events(topics: VectorSums, min_cosine: float) -> DataFrame:
    """Classify topic transitions between consecutive corpora, ordered by corpus name.

    Topics are linked when the cosine similarity of their centroids exceeds `min_cosine`. A link's
    `event` is 'persist' (one-to-one), 'split' (one-to-many), 'merge' (many-to-one) or 'regroup'
    (many-to-many). A topic with no outgoing link gets an 'end' row; one with no incoming link gets
    an 'appear' row, or 'start' in the first period.
    """
    heads = topics.heads()
    periods, period_indices = np.unique(
        heads["corpus"].to_numpy(str), return_inverse=True
    )
    similarities = pairwise_cosine_similarities(centroid_dot_products(topics))
    topic_keys = list(zip(heads["corpus"].tolist(), heads["cluster_id"].tolist()))
    linked_pairs = np.argwhere(
        np.equal.outer(period_indices + 1, period_indices) & (similarities > min_cosine)
    )
    links = [
        (*topic_keys[src], *topic_keys[dst], float(similarities[src, dst]))
        for src, dst in linked_pairs
    ]

    top_terms_df = materialize(
        get_top_terms(topics.means(), ["corpus", "cluster_id", "size"])
    )
    sorted_periods = lit(periods.tolist()).cast("array<string>")

    def shift_period(offset: int) -> Column:
        return get(
            sorted_periods,
            array_position(sorted_periods, col("corpus")).cast("int") - 1 + offset,
        )

    topic_cols = ["corpus", "cluster_id", "size", "terms"]
    sources_df = top_terms_df.select(*topic_cols, shift_period(1)).toDF(
        "from_period", "from_cluster", "from_size", "from_terms", "to_period"
    )
    targets_df = top_terms_df.select(*topic_cols, shift_period(-1)).toDF(
        "to_period", "to_cluster", "to_size", "to_terms", "from_period"
    )
    period_keys = ["from_period", "to_period"]
    transitions_df = (
        topics.spark.createDataFrame(links, LINK_SCHEMA)
        .join(
            sources_df.where(isnotnull("to_period")),
            [*period_keys, "from_cluster"],
            "full",
        )
        .join(targets_df, [*period_keys, "to_cluster"], "full")
    )

    is_split = count("*").over(Window.partitionBy("from_period", "from_cluster")) > 1
    is_merge = count("*").over(Window.partitionBy("to_period", "to_cluster")) > 1
    event = (
        when(isnull("from_period"), "start")
        .when(isnull("from_cluster"), "appear")
        .when(isnull("to_cluster"), "end")
        .when(is_split & is_merge, "regroup")
        .when(is_split, "split")
        .when(is_merge, "merge")
        .otherwise("persist")
    )
    return transitions_df.withColumn("event", event)
