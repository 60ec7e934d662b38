"""DuckDB reference queries for the single-step training jobs."""

from themeloom.plans.shared_sql import LINE_DOCS_CTE, MEMBERS_CTE, build_query

STARTING_LINES = """
    SELECT row_number() OVER (ORDER BY md5('20181031:' || line_id)) - 1 AS cluster_id, line_id, line
    FROM review_lines QUALIFY cluster_id < 5
"""

MEMBER_MEANS = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    SELECT cluster_id, term, size, sum(n) / size AS weight
    FROM members JOIN counts USING (doc_id) JOIN clusters USING (cluster_id)
    GROUP BY cluster_id, term, size
    """,
)
