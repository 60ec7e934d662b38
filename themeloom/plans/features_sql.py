"""DuckDB reference queries for the expected output of the feature jobs."""

from themeloom.plans.shared_sql import (
    COUNTS_CTE,
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    long_texts_cte,
    build_query,
)

TFIDF_WEIGHTS = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    "SELECT doc_id AS line_id, term, n, tf, idf, weight FROM weights",
)

COUNT_VECTORS = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    """
    SELECT doc_id AS line_id, (SELECT count(*) FROM vocabulary) AS width,
           coalesce(list(term_id ORDER BY term_id) FILTER (n > 0), []) AS term_ids,
           coalesce(list(n ORDER BY term_id) FILTER (n > 0), []) AS counts,
           coalesce(max(n), 0) AS max_count
    FROM docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id
    """,
)

LOG10_TFIDF_VECTORS = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    """
    SELECT doc_id AS line_id, (SELECT count(*) FROM vocabulary) AS width,
           coalesce(list(term_id ORDER BY term_id) FILTER (weight > 0), []) AS term_ids,
           coalesce(list(tf * log10(n_docs / df) ORDER BY term_id) FILTER (weight > 0), [])
               AS weights
    FROM docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id
    """,
)

UNIT_TFIDF_WEIGHTS = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    """
    SELECT doc_id AS line_id, term, sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm,
           CASE WHEN norm > 0 THEN weight / norm ELSE 0 END AS unit_weight
    FROM weights
    """,
)

TOP_TERMS_PER_LINE = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    """
    SELECT doc_id AS line_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term DESC)::INT
               AS term_rank,
           term, weight, first_pos::INT AS first_pos
    FROM weights QUALIFY term_rank <= 10
    """,
)

FIRST_LINE_COUNTS = build_query(
    LINE_DOCS_CTE,
    WEIGHTS_CTE,
    "SELECT term_id, term, n FROM weights WHERE doc_id = (SELECT min(doc_id) FROM docs)",
)

FROZEN_IDF_WEIGHTS = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    long_texts_cte("reviews", "review_id", name="new_docs"),
    """
    new_counts AS (
        SELECT review_id, term, count(*) AS n
        FROM (SELECT review_id, unnest(terms) AS term FROM new_docs) GROUP BY ALL
    )""",
    """
    SELECT review_id, term, df IS NOT NULL AS known,
           n / max(n) OVER (PARTITION BY review_id) * coalesce(ln(n_docs / df), 0) AS weight
    FROM new_counts LEFT JOIN vocabulary USING (term)
    """,
)
