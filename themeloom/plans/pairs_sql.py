"""DuckDB reference query for the expected output of the exact pair distance job."""

from themeloom.plans.shared_sql import COUNTS_CTE, LINE_DOCS_CTE, build_query

PAIR_DISTANCES = build_query(
    LINE_DOCS_CTE,
    COUNTS_CTE,
    """
    sides AS (
        SELECT pair_id, term, n FROM line_pairs JOIN counts ON left_id = doc_id
        UNION ALL
        SELECT pair_id, term, -n FROM line_pairs JOIN counts ON right_id = doc_id
    )""",
    "gaps AS (SELECT pair_id, term, sum(n) AS gap, count(*) AS holders FROM sides GROUP BY ALL)",
    """
    known AS (
        SELECT pair_id, coalesce(sum(gap * gap), 0)::BIGINT AS sq_dist,
               count(*) FILTER (holders = 2) AS n_shared
        FROM line_pairs LEFT JOIN gaps USING (pair_id)
        WHERE left_id IN (SELECT doc_id FROM docs) AND right_id IN (SELECT doc_id FROM docs)
        GROUP BY pair_id
    )""",
    "SELECT pair_id, sq_dist, n_shared FROM line_pairs LEFT JOIN known USING (pair_id)",
)
