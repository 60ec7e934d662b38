"""Vocabulary jobs: term indexing, term counts and memory-efficient sketch estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    log10,
    posexplode_outer,
    year,
)

from themeloom.functions.arrays import collect_sorted
from themeloom.operators.cleaning import tokenize_long_texts, build_review_documents
from themeloom.operators.dealing import repartition_by_document, estimate_task_count
from themeloom.operators.joins import lookup_join
from themeloom.operators.ranking import with_global_index, summary_window
from themeloom.operators.sketches import aggregate_sketches
from themeloom.operators.vocabulary import term_totals, with_term_ids
from themeloom.operators.weighting import compute_idf
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.tables import read_table, spread, write_table

# 2**15 registers give a standard error of about 0.6%.
VOCABULARY_SKETCH_BITS = 15
# With this many counters, a frequent-items sketch is off by at most 0.02% of all tokens.
FREQUENT_TERM_COUNTERS = 20_000


def term_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign zero-based term ids in code point order and write them to `vocabulary`."""
    terms = term_totals(load_corpus_documents(spark, data_dir)).select("term")
    output_folder = resolve_output_folder(spark, out_dir, "term_index")
    return write_table(with_term_ids(terms), f"{output_folder}/vocabulary")


def encoded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each corpus line as a sequence of term ids.

    Aggregating the ids sorts all tokens in a task, so the task count scales with the token count.
    """
    docs = load_corpus_documents(spark, data_dir)
    vocabulary = with_term_ids(term_totals(docs))
    n_tasks = estimate_task_count(
        spark, vocabulary.agg(F.sum("n")).collect()[0][0] or 0
    )
    repartitioned = repartition_by_document(docs, n_tasks)
    tokens = repartitioned.select(
        "doc_id", posexplode_outer("terms").alias("place", "term")
    )
    encoded = lookup_join(tokens, vocabulary, ["term"], demand="n")
    return encoded.groupBy(col("doc_id").alias("line_id")).agg(
        collect_sorted("place", "term_id")["term_id"].alias("term_ids")
    )


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by frequency and compute the cumulative token coverage at each rank."""
    totals = materialize(term_totals(load_corpus_documents(spark, data_dir)))
    n_tokens = totals.agg(F.sum("n")).collect()[0][0] or 1
    return with_global_index(totals, [desc("n"), "term"], "place", running="n").select(
        "term",
        "n",
        (col("place") + 1).alias("term_rank"),
        (col("running_n") / n_tokens).alias("coverage"),
    )


def pruned_vocabulary(
    spark: SparkSession, data_dir: str, min_docs: int = 5, max_share: float = 0.5
) -> DataFrame:
    """Index the terms within the document frequency bounds, most frequent first."""
    frequencies = compute_idf(load_corpus_documents(spark, data_dir))
    filtered = frequencies.where(col("df").between(min_docs, col("n_docs") * max_share))
    return with_global_index(
        filtered.select("term", "df"), [desc("df"), "term"], "term_id"
    )


def idf_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each term's document frequency and its natural-log and base-10 IDF to `idf`."""
    idf = (
        compute_idf(load_corpus_documents(spark, data_dir))
        .withColumnRenamed("idf", "idf_ln")
        .withColumn("idf_log10", log10(col("n_docs") / col("df")))
    )
    return write_table(idf, f"{resolve_output_folder(spark, out_dir, 'idf_table')}/idf")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct terms in the reviews.

    HyperLogLog sketches ignore duplicates, so only ids are shuffled, never the review text.
    """
    reviews = spread(
        read_table(spark, data_dir, "reviews").where(isnotnull("posted_at"))
    )
    docs = tokenize_long_texts(reviews.withColumn("posted_year", year("posted_at")))
    doc_counts = docs.groupBy("posted_year").agg(
        count_distinct("review_id").alias("n_docs")
    )
    tokens = docs.select("posted_year", explode("terms").alias("term"))
    sketch = hll_sketch_agg("term", VOCABULARY_SKETCH_BITS)
    yearly_sketches = aggregate_sketches(
        tokens, "posted_year", sketch, hll_union_agg
    ).join(doc_counts, "posted_year")
    cumulative_sketch = hll_union_agg("sketch").over(
        summary_window().orderBy("posted_year")
    )
    return yearly_sketches.select(
        "posted_year",
        "n_docs",
        hll_sketch_estimate("sketch").alias("n_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("n_terms_so_far"),
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find stop-word candidates: terms estimated to be at least `min_share` of review tokens."""
    docs = build_review_documents(read_table(spark, data_dir, "reviews"))
    # Spark cannot combine zero sketches. Group by a constant key so empty input yields no groups.
    tokens = docs.select(lit(True).alias("all"), explode("terms").alias("term"))
    n_counters = lit(FREQUENT_TERM_COUNTERS)
    merged = aggregate_sketches(
        tokens,
        "all",
        call_function("approx_top_k_accumulate", "term", n_counters),
        lambda sketch: call_function("approx_top_k_combine", sketch, n_counters),
    )
    max_candidates = lit(min(int(2 / min_share), FREQUENT_TERM_COUNTERS))
    estimates = inline(call_function("approx_top_k_estimate", "sketch", max_candidates))
    candidates = merged.select(
        estimates.alias("term", "n_estimate"), col("n").alias("n_tokens")
    )
    return candidates.where(col("n_estimate") >= col("n_tokens") * min_share)
