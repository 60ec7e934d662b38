"""DuckDB reference queries for the expected output of the preparation jobs."""

from themeloom.plans.shared_sql import (
    COUNTS_CTE,
    LINE_DOCS_CTE,
    REVIEW_DOCS_CTE,
    STOP_WORDS_CTE,
    build_query,
    tokenize_sql,
)

CLEANED_CORPUS = build_query(
    REVIEW_DOCS_CTE,
    "SELECT review_id, len(terms) AS n_words, array_to_string(terms, ' ') AS line FROM docs",
)

CORPUS_SIZE = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT (SELECT count(*) FROM docs) AS n_docs, (SELECT count(*) FROM tokens) AS n_tokens,
           count(*) AS n_terms, (SELECT count(*) FROM counts) AS n_entries,
           count(*) FILTER (df = 1) AS n_lone_terms,
           (SELECT coalesce(max(len(terms)), 0) FROM docs) AS max_tokens
    FROM vocabulary
    """,
)

CORPUS_WITHOUT_STOP_WORDS = build_query(
    REVIEW_DOCS_CTE,
    COUNTS_CTE,
    STOP_WORDS_CTE,
    "marked AS (SELECT *, term IN (FROM stops) AS is_stop FROM tokens)",
    """
    SELECT doc_id AS review_id,
           coalesce(string_agg(term, ' ' ORDER BY place) FILTER (NOT is_stop), '') AS line,
           count(*) FILTER (NOT is_stop) AS n_kept, count(*) FILTER (is_stop) AS n_removed
    FROM marked GROUP BY doc_id
    """,
)

LENGTH_BUCKETS = build_query(
    f"lengths AS (SELECT DISTINCT review_id, len({tokenize_sql('text')}) AS n FROM reviews)",
    """
    SELECT (n + 9) // 10 * 10 AS max_words, count(*) AS n_reviews, sum(n)::BIGINT AS n_words,
           1 - sum(n_reviews) OVER (ORDER BY max_words) / sum(n_reviews) OVER () AS longer_share
    FROM lengths GROUP BY max_words
    """,
)
