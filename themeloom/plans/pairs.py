"""Compute distances between requested pairs of corpus lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    explode,
    first,
    from_json,
    map_from_arrays,
    map_keys,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)

from themeloom.functions.arrays import let, item_counts
from themeloom.functions.distances import dense_sq_distance, sparse_sq_distance
from themeloom.functions.text import join_terms, split_terms
from themeloom.operators.joins import fits_broadcast, filter_by_ids, salted_lookup_join
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents, lines_to_documents
from themeloom.sources.tables import read_table, spread, write_table
from themeloom.vectors.features import Features, tfidf
from themeloom.vectors.reduction import random_projection


def pair_sq_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exact squared distance on term counts and its number of shared terms.

    Both are null if either id is null or unknown.
    """
    pairs, lines = (
        read_table(spark, data_dir, name) for name in ("line_pairs", "review_lines")
    )
    docs = lines_to_documents(
        spread(_filter_requested_lines(lines, pairs), "line_id", scan=lines)
    )
    serialized_counts = let(item_counts(col("terms")), _serialize_counts)
    vectors = docs.select("doc_id", serialized_counts.alias("vector"))
    count_maps = {side: _deserialize_counts(col(side)) for side in ("left", "right")}
    left, right = col("left"), col("right")
    shared_terms = array_intersect(map_keys(left), map_keys(right))
    return (
        _with_both_vectors(pairs, vectors)
        .withColumns(count_maps)
        .select(
            "pair_id",
            sparse_sq_distance(left, right).alias("sq_dist"),
            array_size(shared_terms).cast("long").alias("n_shared"),
        )
    )


def projected_pair_distances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Estimate TF-IDF distances using a random projection to `n_components` dimensions.

    The projected vectors are written to `reduced_vectors`. Pairs with a null or unknown id
    are dropped.
    """
    features = Features(load_corpus_documents(spark, data_dir))
    projected = random_projection(
        tfidf(features.counts, features.frequencies), n_components, seed
    )
    output_folder = resolve_output_folder(spark, out_dir, "projected_pair_distances")
    stored_vectors = write_table(
        projected.toDF("line_id", "reduced"), f"{output_folder}/reduced_vectors"
    )

    pairs = read_table(spark, data_dir, "line_pairs")
    matched_pairs = _with_both_vectors(
        pairs, _filter_requested_lines(stored_vectors, pairs).toDF("doc_id", "vector")
    ).dropna()
    distance = sqrt(dense_sq_distance(col("left"), col("right")))
    return matched_pairs.select("pair_id", distance.alias("distance"))


def _serialize_counts(counts: Column) -> Column:
    """Serialize a line's terms and counts as a struct of two strings, or null for a null line.

    This reduces shuffle size: a vector is shuffled once for every pair that references it, and
    most of a map's bytes are entry offsets and padding.
    """
    terms = join_terms(counts["term"])
    counts_json = to_json(counts["n"])
    return when(
        counts.isNotNull(), struct(terms.alias("terms"), counts_json.alias("counts"))
    )


def _deserialize_counts(serialized: Column) -> Column:
    """Parse the output of `_serialize_counts` into a map from term to count."""
    counts = from_json(serialized["counts"], "array<long>")
    return map_from_arrays(split_terms(serialized["terms"]), counts)


def _filter_requested_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop unreferenced lines at scan time if the requested ids are small enough to broadcast."""
    line_id = explode(array("left_id", "right_id")).alias("line_id")
    ids = materialize(pairs.select(line_id).distinct())
    return filter_by_ids(lines, ids, "line_id") if fits_broadcast(ids) else lines


def _with_both_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (pair_id, left, right) by joining `vectors` (doc_id, vector) in a single scan."""
    sides = pairs.select(
        "pair_id", posexplode(array("left_id", "right_id")).alias("side", "doc_id")
    )
    joined = salted_lookup_join(sides, vectors, "doc_id", spread_by="pair_id")
    # A pair's sides rarely share a partition, so map-side aggregation would only add a sort.
    return (
        joined.repartition("pair_id")
        .groupBy("pair_id")
        .agg(
            first(when(col("side") == 0, col("vector")), ignorenulls=True).alias(
                "left"
            ),
            first(when(col("side") == 1, col("vector")), ignorenulls=True).alias(
                "right"
            ),
        )
    )
