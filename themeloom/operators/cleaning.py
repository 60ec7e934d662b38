"""Convert raw reviews to documents: deduplicate, clean the text and filter out short reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    lit,
    posexplode_outer,
    size,
    when,
)

from themeloom.functions.arrays import collect_sorted, let
from themeloom.functions.text import clean_words
from themeloom.operators.joins import fits_broadcast, lookup_join, measure_size_bytes
from themeloom.runtime import get_broadcast_limit, materialize
from themeloom.sources.tables import is_small

# Reviews with this many words or fewer are too short to cluster.
SHORT_REVIEW_WORDS = 50
# Stop word lists up to this size are inlined as literals in the query plan.
INLINE_STOP_LIST_BYTES = 32 * 1024


def tokenize_review(text: Column) -> Column:
    """Tokenize a raw review, returning null if it is too short to be a document."""
    return let(
        clean_words(text), lambda words: when(size(words) > SHORT_REVIEW_WORDS, words)
    )


def tokenize_long_texts(df: DataFrame) -> DataFrame:
    """Keep rows whose `text` is long enough and replace it with the token array `terms`."""
    # Spark would push a plain filter below the projection and so clean every text twice.
    terms = explode(array_compact(array(tokenize_review(col("text")))))
    return df.withColumn("terms", terms).drop("text")


def deduplicate_reviews(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Deduplicate a stored table by `review_id`, keeping `text` and `passthrough_cols`.

    Duplicate ids are found from the id column alone. If they can be broadcast, only their texts
    are shuffled. A small table is shuffled in full, which also distributes it across the cores.
    Duplicates are dropped map-side first, so heavily duplicated ids do not cause skew.
    """
    df = reviews.select("review_id", *passthrough_cols, "text")
    if is_small(df):
        return df.dropDuplicates(["review_id"])
    duplicate_ids = materialize(
        df.groupBy("review_id").count().where("count > 1").drop("count")
    )
    if not fits_broadcast(duplicate_ids):
        return df.dropDuplicates(["review_id"])
    duplicate_rows = df.join(broadcast(duplicate_ids), "review_id", "left_semi")
    unique_rows = df.join(broadcast(duplicate_ids), "review_id", "left_anti")
    return unique_rows.union(duplicate_rows.dropDuplicates(["review_id"]))


def build_review_documents(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build documents (doc_id, passthrough columns, terms), dropping duplicate and short reviews."""
    return tokenize_long_texts(
        deduplicate_reviews(reviews, *passthrough_cols)
    ).withColumnRenamed("review_id", "doc_id")


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Clean a hand-maintained stop word list like the reviews, with one row per distinct `term`."""
    return stop_words.select(explode(clean_words(col("word"))).alias("term")).distinct()


def remove_stop_words(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from `terms`, preserving order. Documents that become empty are kept."""
    stop_terms = normalize_stop_words(stop_words)
    if measure_size_bytes(stop_words) <= min(
        INLINE_STOP_LIST_BYTES, get_broadcast_limit(docs.sparkSession)
    ):
        stop_list = [row.term for row in stop_terms.collect()]
        return docs.withColumn(
            "terms", F.filter("terms", lambda term: ~term.isin(stop_list))
        )

    passthrough_cols = [name for name in docs.columns if name != "terms"]
    tokens = docs.select(
        *passthrough_cols, posexplode_outer("terms").alias("place", "term")
    )
    flagged_tokens = lookup_join(
        tokens, materialize(stop_terms.withColumn("is_stop", lit(True))), ["term"]
    )
    return (
        flagged_tokens.withColumn("place", when(col("is_stop").isNull(), col("place")))
        .groupBy(*passthrough_cols)
        .agg(collect_sorted("place", "term")["term"].alias("terms"))
    )
