"""Cluster profiling: outliers, distinctive terms and term coherence."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    ln,
    min_by,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from themeloom.functions.arrays import array_sum, collect_sorted, item_counts
from themeloom.functions.distances import TIE_TOLERANCE
from themeloom.operators.joins import lookup_join
from themeloom.operators.ranking import top_per_group
from themeloom.operators.summaries import TOP_TERMS, rounded_sort_key
from themeloom.runtime import materialize


def find_outliers(assignments: DataFrame, n_stddevs: float) -> DataFrame:
    """Find documents whose centroid distance is over `n_stddevs` standard deviations above the cluster mean.

    Returns (doc_id, cluster_id, distance, error_share), where `error_share` is the document's
    fraction of its cluster's squared error.
    """
    members = materialize(assignments.select("doc_id", "cluster_id", "sq_dist"))
    distance = sqrt("sq_dist")
    cluster_stats = members.groupBy("cluster_id").agg(
        (avg(distance) + n_stddevs * stddev_pop(distance)).alias("limit"),
        F.sum("sq_dist").alias("error"),
        count("*").alias("size"),
    )
    outliers = lookup_join(
        members, materialize(cluster_stats), ["cluster_id"], demand="size"
    ).where(distance > col("limit") + TIE_TOLERANCE)
    error_share = (col("sq_dist") / col("error")).alias("error_share")
    return outliers.select(
        "doc_id", "cluster_id", distance.alias("distance"), error_share
    )


def with_main_term(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace `terms` with `main_term`, the term on which a member differs most from its centroid.

    Ties go to the first term in code point order. Among centroid terms missing from a member, only
    the highest-weighted is a candidate, which avoids comparing against the full centroid.
    """
    members = materialize(members)
    passthrough_cols = [name for name in members.columns if name != "terms"]
    max_distinct_terms = (
        members.agg(F.max(F.size(array_distinct("terms")))).collect()[0][0] or 0
    )
    top_centroid_terms = (
        top_per_group(
            centroids,
            ["cluster_id"],
            [desc("weight"), "term"],
            max_distinct_terms + 1,
            "place",
        )
        .groupBy("cluster_id")
        .agg(collect_sorted("place", "term")["term"].alias("leading_terms"))
    )
    top_missing_term = transform(
        F.slice(array_except("leading_terms", "terms"), 1, 1),
        lambda term: struct(term.alias("term"), lit(0).cast("long").alias("n")),
    )
    candidates = lookup_join(
        members, materialize(top_centroid_terms), ["cluster_id"]
    ).select(
        *passthrough_cols, inline(concat(item_counts(col("terms")), top_missing_term))
    )
    abs_diff = F.abs(col("n") - zeroifnull("weight"))
    return (
        lookup_join(candidates, centroids, ["cluster_id", "term"])
        .groupBy(*passthrough_cols)
        .agg(min_by("term", struct(-abs_diff, "term")).alias("main_term"))
    )


def find_distinctive_terms(cluster_doc_freqs: DataFrame, n_docs: int) -> DataFrame:
    """Return each cluster's top ten terms by `gap`, given rows of (cluster_id, size, term, df_in).

    `gap` is the fraction of the cluster's documents containing a term minus the fraction of all
    other documents containing it. `df_in` and `df_out` are the corresponding document counts.
    """
    df_in, size = col("df_in"), col("size")
    scored_terms = (
        cluster_doc_freqs.withColumn(
            "df_out", F.sum(df_in).over(Window.partitionBy("term")) - df_in
        )
        .withColumn(
            "gap", df_in / size - zeroifnull(try_divide("df_out", n_docs - size))
        )
        .withColumn("rounded", rounded_sort_key(col("gap")))
    )
    top_terms = top_per_group(
        scored_terms, ["cluster_id"], [desc("rounded"), "term"], TOP_TERMS, "term_rank"
    )
    return top_terms.select("cluster_id", "term_rank", "term", "df_in", "df_out", "gap")


def compute_term_coherence(cluster_terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Score each cluster's top `terms` by how often they co-occur in documents.

    `coherence` is the mean normalised pointwise mutual information (NPMI; Bouma, 2009) over term
    pairs: 1 if they only occur together, 0 if independent, -1 if they never co-occur, and null for
    a single term. `n_docs` counts the documents containing any of the terms. Term presence is
    encoded as a bitmask, so documents are counted per mask and never exploded into term pairs.
    """
    cluster_terms = materialize(cluster_terms.select("cluster_id", "terms"))
    term_bits = (
        cluster_terms.select("cluster_id", posexplode("terms").alias("place", "term"))
        .withColumn("bit", expr("shiftleft(1, place)"))
        .groupBy("term")
        .agg(collect_list(struct("cluster_id", "bit")).alias("bits"))
    )
    pattern_counts = (
        lookup_join(
            docs.select("doc_id", explode("terms").alias("term")), term_bits, ["term"]
        )
        .select("doc_id", inline("bits"))
        .groupBy("doc_id", "cluster_id")
        .agg(bit_or("bit").alias("pattern"))
        .groupBy("cluster_id", "pattern")
        .agg(count("*").alias("n"))
        .groupBy("cluster_id")
        .agg(
            F.sum("n").alias("n_docs"),
            collect_list(struct("pattern", "n")).alias("patterns"),
        )
    )
    total_docs = max(docs.count(), 1)

    def compute_probability(mask: Column) -> Column:
        matching = F.filter(
            "patterns", lambda entry: entry["pattern"].bitwiseAND(mask) == mask
        )
        return zeroifnull(array_sum(matching["n"])) / total_docs

    def compute_npmi(pair: Column) -> Column:
        p_joint = compute_probability(pair[0] + pair[1])
        p_independent = compute_probability(pair[0]) * compute_probability(pair[1])
        npmi = ln(p_independent) / ln(p_joint) - 1
        return when(p_joint == 0, -1.0).when(p_joint == 1, 1.0).otherwise(npmi)

    bit_pairs = lit([[1 << i, 1 << j] for i, j in combinations(range(TOP_TERMS), 2)])
    valid_pairs = F.filter(bit_pairs, lambda pair: pair[1] < 2 ** F.size("terms"))
    mean_npmi = try_divide(
        array_sum(transform(valid_pairs, compute_npmi)), F.size(valid_pairs)
    )
    return cluster_terms.join(pattern_counts, "cluster_id", "left").select(
        "cluster_id",
        "terms",
        zeroifnull("n_docs").alias("n_docs"),
        mean_npmi.alias("coherence"),
    )
