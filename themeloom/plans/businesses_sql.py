"""DuckDB reference queries for the per-business jobs."""

from themeloom.plans.shared_sql import (
    MEMBERS_CTE,
    REVIEW_DOCS_CTE,
    WEIGHTS_CTE,
    build_query,
)

BUSINESS_RECORDS = build_query(
    REVIEW_DOCS_CTE,
    MEMBERS_CTE,
    "spread AS (SELECT business_id, cluster_id, count(*) AS size FROM members GROUP BY ALL)",
    """
    SELECT business_id,
           concat('{"business-id":', business_id,
                  CASE WHEN business_name IS NOT NULL THEN ',"name":' || to_json(business_name) END,
                  ',"reviews":', sum(size), ',"clusters":',
                  to_json(list({'id': cluster_id, 'size': size} ORDER BY cluster_id)), '}')
               AS report
    FROM spread JOIN businesses USING (business_id) GROUP BY business_id, business_name
    """,
)

TOP_TERMS_PER_BUSINESS = build_query(
    REVIEW_DOCS_CTE,
    WEIGHTS_CTE,
    "sizes AS (SELECT business_id, count(*) AS size FROM docs GROUP BY business_id)",
    """
    centres AS (
        SELECT business_id, size, term, sum(weight) / size AS mean
        FROM docs JOIN sizes USING (business_id) JOIN weights USING (doc_id)
        GROUP BY business_id, size, term
    )""",
    """
    SELECT business_id, size AS n_docs,
           coalesce(list(term ORDER BY round(mean, 9), term) FILTER (mean > 0), [])[-10:] AS terms,
           max(mean) AS top_weight
    FROM centres GROUP BY business_id, size
    """,
)
