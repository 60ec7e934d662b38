"""Exact Jaccard self-join on word shingles using signature trees.

`build_shingle_sets` merges exact duplicates, and a `SignatureForest` links the distinct texts.

Texts share a profile if their shingle sets have equal size and differ only in shingles found in no
other text, such as a template filled with unique values. They link to the same texts, so a single
leaf represents the whole profile.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from themeloom.llm.frames import ROW_OVERHEAD, beside, fingerprint, text_key
from themeloom.llm.shingle_sets import build_shingle_sets
from themeloom.llm.signature_forest import SHINGLES_PER_TREE, SignatureForest
from themeloom.llm.signature_tree import meets_jaccard_threshold
from themeloom.operators.joins import lookup_join, salted_lookup_join
from themeloom.runtime import materialize


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lowercased. A row's shingle set is its distinct
    windows of `width` words, or a single shingle if it has fewer words. Two rows are linked if
    their Jaccard similarity is greater than or equal to `threshold`. `component_id` is the minimum
    id in the connected component, and `n_links` counts directly linked rows, including exact
    duplicates. `tree_shingles` controls task size and does not affect the result.

    Null texts and texts without words have no links. Duplicate rows are preserved and linked to
    each other. Null ids are ignored when taking the minimum. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = _fingerprint_rows(docs)
    components = _find_duplicate_components(
        docs, fingerprints, width, threshold, tree_shingles, count_links=True
    )
    is_empty = col("n_shingles") == 0
    return salted_lookup_join(
        fingerprints, components, "text_key", spread_by="row_no"
    ).select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
        when(is_empty, 0).otherwise(col("n_links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, with all its columns.

    If rows tie, as duplicate rows do, only one is kept. All rows without words are kept. Links
    are not counted, so the cost of a large near-duplicate cluster scales with texts, not pairs.
    """
    fingerprints = _fingerprint_rows(docs)
    components = _find_duplicate_components(
        docs, fingerprints, width, threshold, tree_shingles, count_links=False
    )
    duplicates = components.where((col("n_links") > 0) & (col("n_shingles") > 0))
    component_lookup = materialize(
        duplicates.select("text_key", "n_copies", "root", "component_id")
    )
    joined = beside(docs, text_key("text"), component_lookup, "n_copies")
    has_min_id = col("root").isNotNull() & col("row.doc_id").eqNullSafe(
        col("component_id")
    )
    representatives = (
        joined.where(has_min_id)
        .groupBy("root")
        .agg(min_by("row", "text_key").alias("row"))
    )
    return (
        joined.where(col("root").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _fingerprint_rows(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            text_key("text").alias("text_key"),
            (zeroifnull(octet_length("text")) + ROW_OVERHEAD).alias("n_bytes"),
            monotonically_increasing_id().alias("row_no"),
        )
    )


def _find_duplicate_components(
    docs: DataFrame,
    fingerprints: DataFrame,
    width: int,
    threshold: float,
    tree_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return (text_key, n_copies, n_shingles, root, component_id, n_links) per distinct text.

    If `count_links` is false, `n_links` is a lower bound that is 0 only for texts without links.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    n_bytes = fingerprints.agg(F.sum("n_bytes")).first()[0] or 0
    profile_bytes = concat(
        col("n_shingles").cast("string").cast("binary"), lit(b":"), "shared"
    )
    profile = when(length("shared") > 0, fingerprint(profile_bytes))
    shingle_sets = materialize(
        build_shingle_sets(docs, n_bytes, width, exact_threshold).withColumn(
            "profile", profile
        )
    )

    candidates = shingle_sets.where(isnotnull("profile"))
    linked_profiles = materialize(
        _link_profiles(candidates, exact_threshold, tree_shingles, count_links)
    )
    texts = shingle_sets.select(
        "text_key", "n_copies", "n_shingles", "node", "first_id", "profile"
    )
    clique_size = when(col("link_each_other"), col("n_rows")).otherwise(col("n_copies"))
    return lookup_join(texts, linked_profiles, ["profile"], "n_rows").select(
        "text_key",
        "n_copies",
        "n_shingles",
        coalesce("root", "node").alias("root"),
        coalesce("lowest_id", "first_id").alias("component_id"),
        (zeroifnull("n_links") + clique_size - 1).alias("n_links"),
    )


def _link_profiles(
    shingle_sets: DataFrame, threshold: Fraction, tree_shingles: int, count_links: bool
) -> DataFrame:
    """Return (profile, n_rows, link_each_other, n_links, root, lowest_id) per linked profile.

    `n_links` counts the rows outside the profile that each of its members links to.
    """
    overlap = F.min(length("shared") / 8).cast("long")
    set_size = F.min("n_shingles")
    profiles = materialize(
        shingle_sets.groupBy("profile").agg(
            F.min("node").alias("node"),
            F.min("first_id").alias("first_id"),
            F.sum("n_copies").alias("n_rows"),
            meets_jaccard_threshold(overlap, 2 * set_size, threshold).alias(
                "link_each_other"
            ),
        )
    )
    representatives = shingle_sets.join(
        profiles.select("node", "n_rows").hint("merge"), "node"
    )
    forest = SignatureForest(representatives, threshold, tree_shingles)
    if count_links:
        links = forest.counted_links()
    else:
        links = forest.components().withColumn("n_links", lit(1))
    linked_profiles = materialize(
        profiles.join(links.hint("merge"), "node", "left")
        .where(col("link_each_other") | isnotnull("n_links"))
        .withColumn("root", coalesce("root", "node"))
    )
    component_ids = linked_profiles.groupBy("root").agg(
        F.min("first_id").alias("lowest_id"), count("*").alias("n")
    )
    return lookup_join(linked_profiles, materialize(component_ids), ["root"], "n").drop(
        "node", "first_id", "n"
    )
