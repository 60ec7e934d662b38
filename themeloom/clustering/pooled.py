"""K-Means for pooled documents, such as all reviews of one business.

A pool may contain a large part of the corpus and thus most of the vocabulary. Pools too wide for a
single row are never collected into arrays: they stay in long format, one row per term, and are
joined to the centroids.
"""

from __future__ import annotations

from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    isnull,
    lit,
    ln,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from themeloom.clustering import lloyd
from themeloom.clustering.scoring import assign
from themeloom.clustering.seeding import Draw
from themeloom.functions.arrays import collect_sorted, index_in
from themeloom.functions.distances import TIE_TOLERANCE, nearest_candidate
from themeloom.operators.joins import fits_broadcast, lookup_join
from themeloom.operators.ranking import sample_ids
from themeloom.runtime import materialize
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.sums import (
    CHECKSUM_BITS,
    WHOLE_CORPUS,
    VectorSums,
    to_partial_sums,
)

MAX_TERMS_IN_ROW = 500_000


def cluster_pools(
    counts_df: DataFrame,
    n_pools: int,
    init_config: Draw,
    iterations: int,
    max_terms_in_row: int,
) -> DataFrame:
    """Run K-Means on the L2-normalized TF-IDF of term counts (doc_id, term, n).

    Returns (doc_id, cluster_id, sq_dist), one row per pool.
    """
    weights_df, pools_df = _unit_tfidf(counts_df, n_pools)
    is_wide = col("n_terms") > max_terms_in_row
    term_weights = collect_list(struct("term", "weight"))
    narrow_df = (
        weights_df.where(~is_wide)
        .groupBy("doc_id")
        .agg(
            term_weights["term"].alias("terms"), term_weights["weight"].alias("weights")
        )
    )
    narrow_vectors = DocumentVectors.of(narrow_df).store()
    has_wide_pools = not pools_df.where(is_wide).isEmpty()
    wide_df = _with_norm_rows(weights_df.where(is_wide)) if has_wide_pools else None

    initial = _to_centroids(
        weights_df,
        sample_ids(pools_df, "doc_id", init_config.n_clusters, init_config.seed),
    )
    with narrow_vectors.cached() as cached_vectors:

        def update_centroids(centroids: VectorSums) -> VectorSums:
            sums = lloyd.average(cached_vectors, centroids)
            return (
                VectorSums.added([sums, _wide_sums(wide_df, centroids)])
                if has_wide_pools
                else sums
            )

        final = lloyd.last(
            islice(
                lloyd.iterate_until_converged(update_centroids, initial), iterations
            ),
            initial,
        )

    assignments_df = assign(narrow_vectors, final).select(
        "doc_id", "cluster_id", "sq_dist"
    )
    return (
        assignments_df.unionByName(_assign_wide(wide_df, final))
        if has_wide_pools
        else assignments_df
    )


def _unit_tfidf(counts_df: DataFrame, n_pools: int) -> tuple[DataFrame, DataFrame]:
    """Return TF-IDF weights (doc_id, term, weight, n_terms) and pool stats (doc_id, norm, n_terms).

    L2 normalization cancels the division by a pool's maximum term count, so that step is skipped.
    """
    doc_freq_df = materialize(counts_df.groupBy("term").agg(count("*").alias("df")))
    tfidf_df = lookup_join(counts_df, doc_freq_df, ["term"], demand="df").select(
        "doc_id", "term", (col("n") * ln(n_pools / col("df"))).alias("weight")
    )
    if not fits_broadcast(doc_freq_df):
        tfidf_df = materialize(tfidf_df)
    norm = sqrt(F.sum(col("weight") * col("weight"))).alias("norm")
    pools_df = materialize(
        tfidf_df.groupBy("doc_id").agg(norm, count("*").alias("n_terms"))
    )
    normalized_weight = zeroifnull(try_divide("weight", "norm")).alias("weight")
    with_norms_df = lookup_join(tfidf_df, pools_df, ["doc_id"], demand="n_terms")
    return (
        with_norms_df.select("doc_id", "term", normalized_weight, "n_terms"),
        pools_df,
    )


def _to_centroids(weights_df: DataFrame, doc_ids: list[int]) -> VectorSums:
    doc_id = col("doc_id")
    sampled_df = weights_df.where(doc_id.isin(doc_ids)).withColumn(
        "cluster_id", index_in(doc_ids, doc_id)
    )
    return VectorSums.from_weights(materialize(sampled_df))


def _with_norm_rows(weights_df: DataFrame) -> DataFrame:
    """Append one row per pool with a null term and the pool's squared norm as its weight."""
    entries_df = weights_df.select("doc_id", "term", "weight")
    sq_norms_df = weights_df.groupBy("doc_id").agg(
        F.sum(col("weight") ** 2).alias("weight")
    )
    return materialize(entries_df.unionByName(sq_norms_df, allowMissingColumns=True))


def _assign_wide(wide_df: DataFrame, centroids: VectorSums) -> DataFrame:
    """Assign each wide pool to its nearest centroid.

    The squared distance sums -2 dot(x, c) from matching terms and |x|^2 + |c|^2 from the pool's
    norm row. Squared centroid norms, one scalar each, are embedded in the query plan as literals
    to avoid a skewed join on a key shared by all pools.
    """
    means_df = materialize(centroids.means())
    weight = col("weight")
    centres_df = means_df.select("cluster_id", "term", weight.alias("centre")).hint(
        "merge"
    )
    products_df = wide_df.join(centres_df, "term").select(
        "doc_id", "cluster_id", (-2 * weight * col("centre")).alias("part")
    )
    centroid_sq_norms = means_df.groupBy("cluster_id").agg(F.sum(weight**2)).collect()
    sq_norm_by_cluster = create_map(*map(lit, chain(*centroid_sq_norms))).cast(
        "map<bigint, double>"
    )
    sq_norms_df = (
        wide_df.where(isnull("term"))
        .select(
            "doc_id",
            "weight",
            explode(sq_norm_by_cluster).alias("cluster_id", "length"),
        )
        .select("doc_id", "cluster_id", (weight + col("length")).alias("part"))
    )
    sq_dist = F.sum("part")
    return (
        products_df.union(sq_norms_df)
        .groupBy("doc_id", "cluster_id")
        .agg(when(sq_dist < TIE_TOLERANCE, 0.0).otherwise(sq_dist).alias("sq_dist"))
        .groupBy("doc_id")
        .agg(
            nearest_candidate(collect_sorted("cluster_id", "sq_dist")).alias("nearest")
        )
        .select("doc_id", "nearest.*")
    )


def _wide_sums(wide_df: DataFrame, centroids: VectorSums) -> VectorSums:
    members_df = lookup_join(
        wide_df, materialize(_assign_wide(wide_df, centroids)), ["doc_id"]
    )
    checksum = shiftrightunsigned(xxhash64("doc_id", "cluster_id"), 64 - CHECKSUM_BITS)
    stat_exprs = {
        "size": lit(1).cast("long"),
        "error": col("sq_dist"),
        "checksum": checksum,
    }
    entries_df = members_df.where(isnull("term") | (col("weight") > 0)).withColumns(
        {
            "corpus": lit(WHOLE_CORPUS),
            "run": lit(0).cast("long"),
            "total": col("weight"),
            **{name: when(isnull("term"), expr) for name, expr in stat_exprs.items()},
        }
    )
    return VectorSums.from_partials(to_partial_sums(entries_df))
