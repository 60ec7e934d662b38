"""Corpus vocabulary: term counts, document frequencies and term ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, explode

from themeloom.operators.ranking import with_global_index


def term_totals(docs: DataFrame) -> DataFrame:
    """Count each term's occurrences across all documents, returning (term, n)."""
    tokens = docs.select(explode("terms").alias("term"))
    return tokens.groupBy("term").agg(count("*").alias("n"))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents containing each term, returning (term, df)."""
    distinct_doc_terms = docs.select(explode(array_distinct("terms")).alias("term"))
    return distinct_doc_terms.groupBy("term").agg(count("*").alias("df"))


def with_term_ids(vocabulary: DataFrame) -> DataFrame:
    """Add `term_id`, each term's zero-based index in code point order."""
    return with_global_index(vocabulary, ["term"], "term_id")
