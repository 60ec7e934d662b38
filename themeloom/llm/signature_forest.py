"""Distribute a corpus-wide set similarity join across tasks using signature trees.

A single tree over all sets would prune nothing, as its upper bitmaps would be saturated. Sets are
therefore sorted to co-locate similar ones and partitioned into trees that each fit in a task.
Matching sets share one of their rarest shingles (prefix filtering), so a set only needs to probe
the trees that contain one of those. Each task joins one tree with itself and with a tree of its
probe sets. It returns a count and one edge per matched set, never the full list of pairs.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from themeloom.llm.components import connected_components, union_components
from themeloom.llm.frames import settle_worker
from themeloom.llm.ragged import Ragged
from themeloom.llm.signature_tree import BitmapTokenSets
from themeloom.operators.joins import lookup_join, filter_by_ids
from themeloom.operators.ranking import with_global_index
from themeloom.runtime import materialize

SHINGLES_PER_TREE = 400_000
# Fixed per-set overhead added to the shingle count, to also bound the number of small sets per tree.
LEAF_WEIGHT = 200
# A shingle is frequent if it appears in the `rarest` column of more than this many trees.
FEW_TREES = 3
ROUTING_COLUMNS = ["node", "place", "weight"]


class SignatureForest:
    """Signature trees that partition `sets` (node, n_rows, n_shingles, shared, rarest, anchor)."""

    def __init__(
        self, sets: DataFrame, threshold: Fraction, tree_shingles: int
    ) -> None:
        weight = (length("shared") / 8 + LEAF_WEIGHT).cast("long").alias("weight")
        ordered = with_global_index(
            sets.select("node", "anchor", "rarest", weight),
            ["anchor", "node"],
            "place",
            "weight",
        )
        tree = floor(col("running_weight") / tree_shingles).alias("tree")
        self.leaves = materialize(ordered.select(*ROUTING_COLUMNS, "rarest", tree))
        self.contents = sets.select("node", "n_rows", "n_shingles", "shared")
        self.threshold = threshold
        self.tree_shingles = tree_shingles

    def counted_links(self) -> DataFrame:
        """Return (node, root, n_links) per matched set; `root` is its component's minimum node.

        Every candidate pair is checked once, so the cost is quadratic in the size of a cluster of
        similar sets.
        """
        probes = _explode_probes(self.leaves).withColumn("stays", lit(False))
        edges = materialize(
            self._walked(self._seating(_route_sets_to_trees(probes)), self.contents)
        )
        counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        with_roots = counts.join(
            connected_components(edges).hint("merge"), "node", "left"
        )
        return with_roots.select(
            "node", coalesce("root", "node").alias("root"), "n_links"
        )

    def components(self) -> DataFrame:
        """Return the (node, root) of `counted_links` at a cost linear in a connected cluster's size.

        In the first pass, a set probes a single tree for all its frequent shingles: the tree with
        the most sets containing one of them. This connects most of each large cluster. A second
        pass checks the remaining candidate pairs between components.
        """
        frequent_shingles = _find_frequent_shingles(_explode_probes(self.leaves))
        probes = lookup_join(
            _explode_probes(self.leaves), frequent_shingles, ["shingle"], "n_sets"
        )
        rare_routes = _route_sets_to_trees(
            probes.where(isnull("hub")).withColumn("stays", lit(False))
        )
        hub_probes = probes.dropna(subset="hub").groupBy(*ROUTING_COLUMNS, "tree")
        hub_routes = (
            hub_probes.agg(F.max("hub")["tree"].alias("host"))
            .where("host != tree")
            .drop("tree")
        )
        roots = connected_components(
            self._walked(
                self._seating(rare_routes.unionByName(hub_routes)), self.contents
            )
        )
        if not frequent_shingles.isEmpty():
            roots = self._completed(roots, frequent_shingles)
        return roots.union(roots.select("root").distinct().select("root", "root"))

    def _completed(self, roots: DataFrame, frequent_shingles: DataFrame) -> DataFrame:
        """Merge partial components that are missing only edges found through frequent shingles.

        For each such shingle, sets in the largest component are not routed to other trees, as
        edges among them would be redundant. Only the remaining sets are sent as probes.
        """
        leaves = self.leaves.join(roots.hint("merge"), "node", "left")
        probes = _explode_probes(leaves.withColumn("root", coalesce("root", "node")))
        probes = lookup_join(
            probes, frequent_shingles.drop("hub"), ["shingle"], "n_sets"
        )
        probes = probes.dropna(subset="n_sets").drop("n_sets")
        largest_components = materialize(
            probes.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "root")).alias("largest"),
                F.sum("count").alias("n_sets"),
            )
        )
        probes = lookup_join(probes, largest_components, ["shingle"], "n_sets")
        in_largest = col("root") == col("largest.root")
        routes = materialize(
            _route_sets_to_trees(probes.withColumn("stays", in_largest)).distinct()
        )
        if routes.isEmpty():
            return roots
        assignments = materialize(self._seating(routes, with_self_joins=False))
        edges = self._walked(
            assignments, filter_by_ids(self.contents, assignments, "node")
        )
        return connected_components(roots.union(edges.select("node", "root")))

    def _seating(self, routes: DataFrame, with_self_joins: bool = True) -> DataFrame:
        """Assign sets to tasks as (node, place, host, sitting, is_resident, is_self_join).

        If a tree has too many probe sets for one task, they are split by a salt (`sitting`) and
        the tree is replicated for each salt. The self-join, if requested, runs only for salt 0.
        """
        routes = materialize(routes.distinct())
        n_salts = ceil(F.sum("weight") / self.tree_shingles).alias("n_sittings")
        salt_counts = materialize(routes.groupBy("host").agg(n_salts))
        salt = pmod(xxhash64("node"), col("n_sittings"))
        probe_side = lookup_join(
            routes.drop("weight"), salt_counts, ["host"], "n_sittings"
        ).withColumns({"sitting": salt, "is_resident": lit(False)})
        tree_members = self.leaves.select("node", "place", col("tree").alias("host"))
        tree_members = lookup_join(tree_members, salt_counts, ["host"], "n_sittings")
        tree_members = (
            tree_members.fillna(1, "n_sittings")
            if with_self_joins
            else tree_members.dropna()
        )
        all_salts = explode(sequence(lit(0), col("n_sittings") - 1))
        build_side = tree_members.withColumns(
            {"sitting": all_salts, "is_resident": lit(True)}
        )
        assignments = build_side.unionByName(probe_side).drop("n_sittings")
        return assignments.withColumn(
            "is_self_join", (col("sitting") == 0) & with_self_joins
        )

    def _walked(self, assignments: DataFrame, contents: DataFrame) -> DataFrame:
        """Run the tree joins and return each matched node's local root and match count per task."""
        threshold = self.threshold
        groups = assignments.join(contents.hint("merge"), "node").groupBy(
            "host", "sitting"
        )
        return groups.applyInArrow(
            lambda group: _join_tree_candidates(group, threshold),
            "node long, root long, n_links long",
        )


def _explode_probes(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn("shingle", explode("rarest")).drop("rarest")


def _find_frequent_shingles(probes: DataFrame) -> DataFrame:
    """Return (shingle, n_sets, hub) per frequent shingle; `hub` is its maximum (set count, tree)."""
    tree_counts = probes.groupBy("shingle", "tree").count().groupBy("shingle")
    shingle_stats = tree_counts.agg(
        count("*").alias("n_trees"),
        F.sum("count").alias("n_sets"),
        F.max(struct("count", "tree")).alias("hub"),
    )
    return materialize(shingle_stats.where(col("n_trees") > FEW_TREES).drop("n_trees"))


def _route_sets_to_trees(probes: DataFrame) -> DataFrame:
    """Return routes (node, place, weight, host) that co-locate sets sharing a shingle.

    A set is routed to trees before its own, and to later trees with a set flagged `stays`.
    Flagged sets are not routed, so two of them are never brought together. The self-join runs on
    trees rather than sets, so the rows per join key grow only with the number of trees.
    """
    postings = probes.select("shingle", "tree", "stays").distinct()
    targets = postings.toDF("shingle", "host", "waits").hint("merge")
    target_tree = col("host")
    source_tree = col("tree")
    is_routed = ~col("stays")
    routes = postings.where(is_routed).join(targets, "shingle")
    routes = routes.where(
        (target_tree < source_tree) | (col("waits") & (target_tree > source_tree))
    ).hint("merge")
    return (
        probes.where(is_routed)
        .join(routes, ["shingle", "tree"])
        .select(*ROUTING_COLUMNS, "host")
    )


def _join_tree_candidates(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Join a tree with its probe sets, and with itself if `is_self_join` is set."""
    settle_worker()
    group = group.sort_by("node")
    tokens = Ragged.from_bytes(group["shared"], np.int64)
    sizes = group["n_shingles"].to_numpy()
    row_counts = group["n_rows"].to_numpy()

    # Cluster texts by their minimum shingle hash and order the clusters by mean set size.
    cluster_ids = np.unique(tokens.values[tokens.firsts], return_inverse=True)[1]
    mean_sizes = np.bincount(cluster_ids, sizes) / np.bincount(cluster_ids)
    order = np.lexsort((group["place"].to_numpy(), mean_sizes[cluster_ids]))
    is_build_side = group["is_resident"].to_numpy()[order]

    sets = BitmapTokenSets(tokens, sizes)
    links = sets.links(threshold, order[~is_build_side], order[is_build_side])
    if group["is_self_join"][0].as_py():
        links = chain(links, sets.links(threshold, order[is_build_side]))
    roots = np.arange(len(group))
    n_links = np.zeros(len(group), np.int64)
    for left, right in links:
        roots = union_components(roots, left, right)
        np.add.at(n_links, left, row_counts[right])
        np.add.at(n_links, right, row_counts[left])

    edges = {
        "node": group["node"],
        "root": group["node"].take(roots),
        "n_links": n_links,
    }
    return pa.table(edges).filter(n_links > 0)
