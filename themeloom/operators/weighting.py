"""Term counts and TF-IDF weights in long format, with one row per document and term."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    ln,
    struct,
    zeroifnull,
)

from themeloom.functions.arrays import first_positions, item_counts
from themeloom.operators.dealing import repartition_by_salted_key
from themeloom.operators.joins import lookup_join
from themeloom.operators.vocabulary import document_frequencies
from themeloom.runtime import materialize


def _with_term_counts(docs: DataFrame) -> DataFrame:
    """Replace `terms` with per-term `counts` and add their maximum, `max_count`."""
    # Exploding a single-element array makes Spark evaluate each value once per document, not per term.
    return (
        docs.withColumn("counts", explode(array(item_counts(col("terms")))))
        .withColumn("max_count", explode(array(array_max("counts.n"))))
        .drop("terms")
    )


def term_counts(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per document and distinct term, with its count `n` and the document's `max_count`.

    Terms are counted within each row, so no shuffle is needed. With `keep_empty`, a document
    without terms produces one row with a null term.
    """
    passthrough_cols = [name for name in docs.columns if name != "terms"]
    unnest = inline_outer if keep_empty else inline
    return _with_term_counts(docs).select(
        *passthrough_cols, "max_count", unnest("counts")
    )


def term_counts_with_positions(docs: DataFrame) -> DataFrame:
    """Return `term_counts` plus `first_pos`, the zero-based position of each term's first occurrence."""
    passthrough_cols = [name for name in docs.columns if name != "terms"]
    doc_counts = _with_term_counts(
        docs.withColumn("first_pos", first_positions(col("terms")))
    )
    exploded = doc_counts.select(
        *passthrough_cols, "max_count", inline(arrays_zip("counts", "first_pos"))
    )
    return exploded.select(*passthrough_cols, "max_count", "counts.*", "first_pos")


def term_counts_with_sentinel(docs: DataFrame) -> DataFrame:
    """Return `term_counts` plus one sentinel row per document, with a null term and a count of 0.

    Aggregating by term then also yields the document count, under the null term.
    """
    passthrough_cols = [name for name in docs.columns if name != "terms"]
    sentinel = struct(
        lit(None).cast("string").alias("term"), lit(0).cast("long").alias("n")
    )
    return _with_term_counts(docs).select(
        *passthrough_cols, "max_count", inline(array_append("counts", sentinel))
    )


def compute_idf(docs: DataFrame, log_fn: Callable[[Column], Column] = ln) -> DataFrame:
    """Return (term, n_docs, df, idf), where idf = log_fn(n_docs / df), without smoothing."""
    n_docs = lit(docs.count()).cast("long")
    return document_frequencies(docs).select(
        "term", n_docs.alias("n_docs"), "df", log_fn(n_docs / col("df")).alias("idf")
    )


def with_tfidf(
    counts: DataFrame, idf: DataFrame, same_corpus: bool = True
) -> DataFrame:
    """Add `tf` (n / max_count), the columns of `idf`, and the TF-IDF `weight`.

    Terms missing from `idf` get a null `idf` and a weight of 0. `same_corpus` indicates that `idf`
    was computed from these documents, so its `df` column can be used to identify hot keys.
    """
    joined = lookup_join(counts, idf, ["term"], demand="df" if same_corpus else None)
    tf = col("n") / col("max_count")
    return joined.withColumns({"tf": tf, "weight": tf * zeroifnull("idf")})


def term_counts_by_group(docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Group documents by `key` and return term counts (key, term, n) and group sizes (key, n_docs)."""
    terms_with_sentinel = array_append("terms", lit(None).cast("string"))
    return _aggregate_by_group(
        docs.select(key, explode(terms_with_sentinel).alias("term")), [key]
    )


def term_frequencies_by_group(docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Like `term_counts_by_group`, but `n` is the document frequency and `tf` the summed term frequency.

    Documents are repartitioned by group before their terms are exploded, so each task aggregates
    only its own groups. Only the partial aggregates of groups split by salting are shuffled.
    """
    tf = F.sum(col("n") / col("max_count")).alias("tf")
    counts, sizes = _aggregate_by_group(
        term_counts_with_sentinel(repartition_by_salted_key(docs, key)),
        [key, "piece"],
        tf,
    )
    unsalted = counts.where(isnull("piece")).drop("piece")
    salted = counts.where(isnotnull("piece"))
    merged = salted.groupBy(key, "term").agg(
        F.sum("n").alias("n"), F.sum("tf").alias("tf")
    )
    group_sizes = sizes.groupBy(key).agg(F.sum("n_docs").alias("n_docs"))
    return unsalted.unionByName(materialize(merged)), materialize(group_sizes)


def _aggregate_by_group(
    terms_with_sentinel: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute term counts and group sizes in one pass. Also grouping by term mitigates key skew."""
    aggregated = materialize(
        terms_with_sentinel.groupBy(*keys, "term").agg(
            count("*").alias("n"), *extra_aggs
        )
    )
    sizes = aggregated.where(isnull("term")).select(*keys, col("n").alias("n_docs"))
    return aggregated.where(isnotnull("term")), materialize(sizes)
