"""Connected components: in memory for bounded graphs, and distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the edges into a copy of `roots`, mapping each node to its component's minimum id."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the graph given by `edges` (node, root).

    The root is the smallest node in the component. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge quickly even on long chains and never increase the edge count.
    """
    oriented_cols = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    edges = materialize(
        edges.where(col("node") != col("root")).select(*oriented_cols).distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"])
    return materialize(
        joined.select("node", coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return materialize(
        joined.select(node.alias("node"), col("lowest").alias("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_lower", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_lower").alias("has_lower"), count("*").alias("n")
    )
    return degrees.where((col("has_lower") == 1) & (col("n") > 1)).count() == 0
