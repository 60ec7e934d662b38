"""DuckDB reference queries that fully recompute the expected output of the maintenance jobs."""

from themeloom.plans.shared_sql import CURRENT_DOCS_CTE, long_texts_cte, build_query

CURRENT_CORPUS = build_query(
    CURRENT_DOCS_CTE,
    "SELECT review_id, array_to_string(terms, ' ') AS line, change_id FROM docs",
)

FREQUENCIES_BEFORE_AND_AFTER = build_query(
    CURRENT_DOCS_CTE,
    long_texts_cte("reviews", "review_id", name="first_docs"),
    """
    held AS (
        SELECT unnest(list_distinct(terms)) AS term, false AS is_current FROM first_docs
        UNION ALL
        SELECT unnest(list_distinct(terms)), true FROM docs
    )""",
    """
    SELECT term, count(*) FILTER (NOT is_current) AS df_before,
           count(*) FILTER (is_current) AS df_after,
           ln((SELECT count(*) FROM docs) / nullif(df_after, 0)) AS idf
    FROM held GROUP BY term
    """,
)
