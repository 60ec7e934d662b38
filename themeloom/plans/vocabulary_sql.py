"""DuckDB reference queries for the vocabulary jobs."""

from themeloom.plans.shared_sql import COUNTS_CTE, LINE_DOCS_CTE, build_query

TERM_IDS = build_query(
    LINE_DOCS_CTE, COUNTS_CTE, "SELECT term, term_id FROM vocabulary"
)

ENCODED_LINES = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT doc_id AS line_id,
           coalesce(list(term_id ORDER BY place) FILTER (term IS NOT NULL), []) AS term_ids
    FROM docs LEFT JOIN tokens USING (doc_id) LEFT JOIN vocabulary USING (term) GROUP BY doc_id
    """,
)

TERM_COVERAGE = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT term, occurrences AS n, row_number() OVER ranking AS term_rank,
           sum(occurrences) OVER ranking / sum(occurrences) OVER () AS coverage
    FROM vocabulary WINDOW ranking AS (ORDER BY occurrences DESC, term)
    """,
)

PRUNED_TERM_IDS = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT term, df, row_number() OVER (ORDER BY df DESC, term) - 1 AS term_id
    FROM vocabulary WHERE df >= 5 AND 2 * df <= n_docs
    """,
)

INVERSE_FREQUENCIES = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    SELECT term, n_docs, df, ln(n_docs / df) AS idf_ln, log10(n_docs / df) AS idf_log10
    FROM vocabulary
    """,
)
