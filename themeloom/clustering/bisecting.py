"""Bisecting K-Means: split the documents in two, again and again.

A leaf of the tree is a corpus named by its path from the root, a string of 0 and 1. All leaves
of one level are therefore split in the same passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, xxhash64
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from themeloom.clustering import lloyd
from themeloom.clustering.scoring import nearest, sq_distances
from themeloom.clustering.seeding import sample_distant_documents
from themeloom.vectors.block import Block
from themeloom.vectors.documents import DocumentVectors, StoredVectors
from themeloom.vectors.features import sum_by_corpus
from themeloom.vectors.sums import VectorSums, compute_partial_sums

LEAF_FIELDS = [
    StructField("path", StringType()),
    StructField("cluster_id", LongType()),
    StructField("sq_dist", DoubleType()),
]


@dataclass(frozen=True)
class BisectingTree:
    """A fitted bisecting K-Means tree.

    Attributes:
        leaves: the document vectors, with `corpus` set to each document's leaf path.
        means: the mean of each leaf.
        splits: for each level, the two centres used to split each node.
    """

    leaves: StoredVectors
    means: VectorSums
    splits: list[VectorSums]

    def centres(self) -> DataFrame:
        """Return the tree as (path, is_mean, term, weight) rows for `assign_to_leaves`.

        Every non-root node has a centre used to route documents to it; a leaf also has its mean.
        """
        centres_df = self.means.means().select("corpus", lit(True), "term", "weight")
        child_path = concat("corpus", col("cluster_id").cast("string"))
        for level in self.splits:
            centres_df = centres_df.union(
                level.means().select(child_path, lit(False), "term", "weight")
            )
        return centres_df.toDF("path", "is_mean", "term", "weight")


def fit_bisecting_tree(
    vectors: StoredVectors, n_leaves: int, iterations: int, seed: int
) -> BisectingTree:
    """Fit a bisecting tree on a single corpus, rewriting only the documents of split leaves.

    If splitting every leaf would exceed `n_leaves`, the largest are split first. The tree has
    fewer than `n_leaves` leaves only if no leaf contains two distinct vectors.
    """
    means, splits = sum_by_corpus(vectors), []
    stores_by_path = dict.fromkeys(means.heads()["corpus"], vectors)
    attempted_paths: set[str] = set()
    while True:
        leaf_stats = means.heads()
        splittable = leaf_stats[
            (leaf_stats["size"] > 1) & ~leaf_stats["corpus"].isin(attempted_paths)
        ]
        paths = splittable.nlargest(n_leaves - len(leaf_stats), "size")[
            "corpus"
        ].tolist()
        if not paths:
            return BisectingTree(
                _union_leaves(stores_by_path, stores_by_path) if splits else vectors,
                means,
                splits,
            )
        attempted_paths.update(paths)
        with _union_leaves(stores_by_path, paths).cached() as selected_leaves:
            initial_centres = _initial_split(selected_leaves, means, seed)
            child_centres = lloyd.fit(
                selected_leaves, initial_centres, iterations - 1, lloyd.TOLERANCE
            )
            reassigned = selected_leaves.regroup(_assign_to_child, beside=child_centres)
        new_means = sum_by_corpus(reassigned)

        # Keep a leaf unsplit if all of its documents were assigned to the same child.
        nonempty_paths = set(new_means.heads()["corpus"])
        parents = {path for path in paths if {f"{path}0", f"{path}1"} <= nonempty_paths}
        children = {f"{path}{side}": reassigned for path in parents for side in "01"}
        unsplit = {
            path: store for path, store in stores_by_path.items() if path not in parents
        }
        stores_by_path = unsplit | children
        means = VectorSums.added(
            [_filter_by_paths(means, unsplit), _filter_by_paths(new_means, children)]
        )
        splits.append(_filter_by_paths(child_centres, parents))


def assign_to_leaves(vectors: DocumentVectors, centres: DataFrame) -> DataFrame:
    """Assign each document to a leaf of `centres` by following the nearest child from the root.

    Returns the pass-through columns, `path`, the leaf's left-to-right index as `cluster_id`, and
    `sq_dist` to the leaf mean. Ties go to child 0. A tree fitted on no documents returns no rows.
    """
    centres = centres.withColumn("cluster_id", xxhash64("path", "is_mean"))
    nodes = centres.select("path", "is_mean", "cluster_id").distinct().collect()
    row_index = {
        node[:2]: i for i, node in enumerate(sorted(nodes, key=lambda node: node[2]))
    }
    leaf_ids = {
        path: i
        for i, path in enumerate(sorted(path for path, is_mean in row_index if is_mean))
    }

    def assign_block(block: Block, model: Block) -> Iterator[dict]:
        stack = [("", block)] if leaf_ids else []
        while stack:
            path, docs = stack.pop()
            if path in leaf_ids:
                yield {
                    **docs.head_columns(),
                    "path": [path] * len(docs),
                    "cluster_id": np.full(len(docs), leaf_ids[path]),
                    "sq_dist": sq_distances(docs, model.take([row_index[path, True]]))[
                        0
                    ],
                }
                continue
            child_labels = nearest(
                docs, model.take([row_index[path + side, False] for side in "01"])
            )[0]
            for side in np.unique(child_labels):
                stack.append(
                    (f"{path}{side}", docs.take(np.flatnonzero(child_labels == side)))
                )

    schema = StructType([*vectors.head_schema, *LEAF_FIELDS])
    return vectors.rows(assign_block, schema, beside=VectorSums.from_weights(centres))


def _union_leaves(
    stores_by_path: Mapping[str, StoredVectors], paths: Iterable[str]
) -> StoredVectors:
    """Union the leaves at `paths`, reading each from the stored vectors that contain it."""
    paths_by_store = defaultdict(list)
    for path in sorted(paths):
        paths_by_store[stores_by_path[path]].append(path)
    return StoredVectors.together(
        [store.of_corpora(leaf_paths) for store, leaf_paths in paths_by_store.items()]
    )


def _filter_by_paths(sums: VectorSums, paths: Iterable[str]) -> VectorSums:
    heads = sums.heads()
    is_selected = heads["corpus"].isin(list(paths))
    return sums if is_selected.all() else sums.renamed(heads[is_selected])


def _initial_split(leaves: StoredVectors, means: VectorSums, seed: int) -> VectorSums:
    """Split each leaf by the hyperplane through its mean whose normal points to a random member.

    Initializing from two documents would usually just isolate one of them, because in high
    dimensions almost every vector is closer to the one with the smaller norm.
    """
    pivots = sample_distant_documents(leaves, means, count=1, seed=seed, first_id=1)

    def sum_by_side(block: Block, model: Block) -> Iterator[dict]:
        if len(model) == 2:
            sq_dist_to_mean, sq_dist_to_pivot = sq_distances(block, model)
            is_pivot_side = sq_dist_to_pivot < sq_dist_to_mean + model.head("error")[1]
            yield compute_partial_sums(block, is_pivot_side.astype(np.int64))

    return leaves.sums(sum_by_side, beside=VectorSums.added([means, pivots]))


def _assign_to_child(block: Block, halves: Block) -> pa.Array:
    """Return each document's nearest child path, or its current path if the leaf was not split."""
    if len(halves) < 2:
        return block.heads["corpus"]
    return pa.array([f"{block.corpus}0", f"{block.corpus}1"]).take(
        nearest(block, halves)[0]
    )
