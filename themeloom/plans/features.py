"""Term-count and TF-IDF features for each review, in long format or as sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    log10,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from themeloom.functions.arrays import collect_sorted
from themeloom.functions.text import hash_bucket
from themeloom.operators.cleaning import build_review_documents
from themeloom.operators.joins import (
    fits_broadcast,
    lookup_join,
    with_join_hint,
    materialize_for_lookup,
)
from themeloom.operators.ranking import top_per_group
from themeloom.operators.summaries import TOP_TERMS, rounded_sort_key
from themeloom.operators.vocabulary import (
    document_frequencies,
    term_totals,
    with_term_ids,
)
from themeloom.operators.weighting import (
    compute_idf,
    term_counts,
    term_counts_with_positions,
    with_tfidf,
)
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.corpus import load_corpus_documents, lines_to_documents
from themeloom.sources.tables import read_table, task_count, write_table
from themeloom.vectors.features import Features
from themeloom.vectors.reduction import principal_coordinates, frequent_term_tfidf


def tfidf_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    corpus: str | None = None,
) -> DataFrame:
    """Compute the count, term frequency, natural-log IDF and weight of each term in each line.

    The IDF of all terms is also written to the `idf` table. `corpus` optionally specifies text
    files to read instead of the corpus table.
    """
    docs = load_corpus_documents(spark, data_dir, corpus)
    output_path = resolve_output_folder(spark, out_dir, "tfidf_features")
    idf = write_table(compute_idf(docs), f"{output_path}/idf")
    return with_tfidf(term_counts(docs), idf).select(
        col("doc_id").alias("line_id"), "term", "n", "tf", "idf", "weight"
    )


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each line as a sparse count vector over the indexed vocabulary."""
    docs = load_corpus_documents(spark, data_dir)
    vocabulary = with_term_ids(document_frequencies(docs))
    indexed_counts = lookup_join(
        term_counts(docs, keep_empty=True), vocabulary, ["term"], demand="df"
    )
    vector = collect_sorted("term_id", "n")
    return indexed_counts.groupBy(col("doc_id").alias("line_id")).agg(
        lit(vocabulary.count()).cast("long").alias("width"),
        vector["term_id"].alias("term_ids"),
        vector["n"].alias("counts"),
        zeroifnull(F.max("n")).alias("max_count"),
    )


def tfidf_log10_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each line's positive base-10 TF-IDF weights to `vectors`, along with a `vocabulary` table."""
    docs = load_corpus_documents(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "tfidf_log10_vectors")
    vocabulary = write_table(
        with_term_ids(compute_idf(docs, log10)), f"{output_path}/vocabulary"
    )
    vector = collect_sorted("term_id", "weight")
    vectors = (
        with_tfidf(term_counts(docs, keep_empty=True), vocabulary)
        .withColumn("term_id", when(col("weight") > 0, col("term_id")))
        .groupBy(col("doc_id").alias("line_id"))
        .agg(
            lit(vocabulary.count()).cast("long").alias("width"),
            vector["term_id"].alias("term_ids"),
            vector["weight"].alias("weights"),
        )
    )
    return write_table(vectors, f"{output_path}/vectors")


def _load_documents_and_idf(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the corpus and its IDF, partitioned so that grouping weights by document takes one shuffle.

    Shuffling lines is cheaper than shuffling their exploded terms, but the partitioning is only
    preserved if the IDF join is a broadcast join.
    """
    idf = materialize(compute_idf(load_corpus_documents(spark, data_dir)))
    lines = read_table(spark, data_dir, "review_lines")
    if fits_broadcast(idf):
        lines = lines.repartition(task_count(lines), "line_id")
    return lines_to_documents(lines), idf


def tfidf_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each line. All-zero vectors remain zero."""
    norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy("doc_id")))
    docs, idf = _load_documents_and_idf(spark, data_dir)
    weights = with_tfidf(term_counts(docs), idf).withColumn("norm", norm)
    unit_weight = zeroifnull(try_divide("weight", "norm")).alias("unit_weight")
    return weights.select(col("doc_id").alias("line_id"), "term", "norm", unit_weight)


def doc_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's top ten terms by TF-IDF weight, with the position of their first occurrence."""
    docs, idf = _load_documents_and_idf(spark, data_dir)
    counts = term_counts_with_positions(docs)
    weights = with_tfidf(counts, idf).withColumn(
        "rounded", rounded_sort_key(col("weight"))
    )
    order_by = [desc("rounded"), desc("term")]
    return top_per_group(weights, ["doc_id"], order_by, TOP_TERMS, "term_rank").select(
        col("doc_id").alias("line_id"), "term_rank", "term", "weight", "first_pos"
    )


def first_doc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first line's count vector, indexed against the full corpus vocabulary."""
    lines = read_table(spark, data_dir, "review_lines")
    first_id = lines.agg(F.min("line_id")).collect()[0][0]
    first_line_counts = term_counts(
        lines_to_documents(lines.where(col("line_id") == first_id))
    )
    vocabulary = with_term_ids(
        term_totals(load_corpus_documents(spark, data_dir)).select("term")
    )
    return vocabulary.join(with_join_hint(first_line_counts), "term").select(
        "term_id", "term", "n"
    )


def frozen_idf_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus `idf` table and apply it to the raw reviews; out-of-vocabulary terms get weight 0."""
    output_path = resolve_output_folder(spark, out_dir, "frozen_idf_features")
    idf = write_table(
        compute_idf(load_corpus_documents(spark, data_dir)), f"{output_path}/idf"
    )
    docs = materialize_for_lookup(
        build_review_documents(read_table(spark, data_dir, "reviews")), idf
    )
    return with_tfidf(term_counts(docs), idf, same_corpus=False).select(
        col("doc_id").alias("review_id"),
        "term",
        isnotnull("idf").alias("known"),
        "weight",
    )


def hashed_tfidf(
    spark: SparkSession, data_dir: str, n_buckets: int = 65536
) -> DataFrame:
    """Compute TF-IDF over a fixed number of hash buckets, for corpora with too many terms to index."""
    buckets = transform("terms", lambda term: hash_bucket(term, n_buckets))
    docs = load_corpus_documents(spark, data_dir).withColumn("terms", buckets)
    return with_tfidf(term_counts(docs), materialize(compute_idf(docs))).select(
        col("doc_id").alias("line_id"), col("term").alias("bucket"), "n", "weight"
    )


def tfidf_principal_components(
    spark: SparkSession, data_dir: str, n_terms: int = 200, n_components: int = 8
) -> DataFrame:
    """Project each line's TF-IDF vector of frequent terms onto the top principal components."""
    _, vectors = frequent_term_tfidf(
        Features(load_corpus_documents(spark, data_dir)), n_terms
    )
    return principal_coordinates(vectors, n_components).withColumnRenamed(
        "doc_id", "line_id"
    )
