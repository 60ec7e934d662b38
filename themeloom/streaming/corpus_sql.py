"""DuckDB batch queries equivalent to the final output of the corpus streaming jobs."""

from themeloom.plans.shared_sql import (
    CHANGE_DOCS_CTE,
    COUNTS_CTE,
    LINE_DOCS_CTE,
    STOP_WORDS_CTE,
    build_query,
)

TERM_COUNTS_AND_IDF = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT term, occurrences AS n, df, first_doc_id AS first_line_id, ln(n_docs / df) AS idf
    FROM vocabulary
    """,
)

WEEKLY_UNKNOWN_WORDS = build_query(
    CHANGE_DOCS_CTE,
    COUNTS_CTE,
    STOP_WORDS_CTE,
    """
    words AS (
        SELECT *, term NOT IN (SELECT unnest(string_split(line, ' ')) FROM review_lines) AS is_new
        FROM tokens ANTI JOIN stops USING (term)
    )""",
    """
    SELECT date_trunc('week', changed_at)::DATE AS week_start, count(DISTINCT doc_id) AS n_docs,
           count(term) AS n_words, count(*) FILTER (is_new) AS n_unknown,
           count(DISTINCT term) FILTER (is_new) AS n_unknown_terms
    FROM docs LEFT JOIN words USING (doc_id) GROUP BY week_start
    """,
)
