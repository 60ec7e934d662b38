"""Per-cluster summaries for reports: size, error and top terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    reverse,
    rint,
    when,
)

from themeloom.functions.arrays import collect_sorted
from themeloom.operators.ranking import top_per_group, summary_window

TOP_TERMS = 10
# Compare computed weights at this precision so that floating-point noise does not affect ordering.
WEIGHT_DECIMALS = 9


def rounded_sort_key(weight: Column, decimals: int = WEIGHT_DECIMALS) -> Column:
    """Return a sort key that treats weights as tied if they are equal to `decimals` places."""
    return rint(weight * 10.0**decimals)


def get_top_terms(
    weights: DataFrame, keys: Sequence[str], decimals: int | None = WEIGHT_DECIMALS
) -> DataFrame:
    """Return each group's top ten positive-weight `terms`, by ascending weight, and `top_weight`.

    On ties, the term later in code point order ranks higher. If `decimals` is None, weights are
    compared without rounding.
    """
    weight = col("weight")
    sort_key = weight if decimals is None else rounded_sort_key(weight, decimals)
    candidates = weights.withColumns(
        {"term": when(weight > 0, col("term")), "compared": sort_key}
    )
    top_terms = top_per_group(
        candidates, keys, [desc("compared"), desc("term")], TOP_TERMS, "place"
    )
    terms = reverse(array_compact(collect_sorted("place", "term")["term"]))
    return top_terms.groupBy(*keys).agg(
        terms.alias("terms"), F.max(weight).alias("top_weight")
    )


def cluster_totals(
    assignments: DataFrame, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Compute each group's document count (`size`) and sum of squared distances (`error`)."""
    return assignments.groupBy(*keys).agg(
        count("*").alias("size"), F.sum("sq_dist").alias("error")
    )


def with_wsse(clusters: DataFrame) -> DataFrame:
    """Add `wsse`, the within-cluster sum of squared errors. Expects one row per cluster."""
    return clusters.withColumn("wsse", F.sum("error").over(summary_window()))


def summarize_clusters(
    assignments: DataFrame, centroids: DataFrame, decimals: int | None = WEIGHT_DECIMALS
) -> DataFrame:
    """Return (cluster_id, size, error, terms, wsse) for every centroid; size and error may be 0."""
    top_terms = get_top_terms(centroids, ["cluster_id"], decimals)
    clusters = top_terms.join(cluster_totals(assignments), "cluster_id", "full").fillna(
        0
    )
    terms = coalesce("terms", array()).alias("terms")
    return with_wsse(clusters.select("cluster_id", "size", "error", terms))
