"""DuckDB batch queries equivalent to the final output of the monitoring streaming jobs."""

from themeloom.plans.shared_sql import (
    CHANGE_DOCS_CTE,
    CURRENT_DOCS_CTE,
    MEMBERS_CTE,
    build_query,
)

CHANGE_LABELS = build_query(
    CHANGE_DOCS_CTE,
    MEMBERS_CTE,
    "SELECT change_id, review_id, cluster_id, sq_dist FROM members",
)

DAILY_CLUSTER_TOTALS = build_query(
    CHANGE_DOCS_CTE,
    MEMBERS_CTE,
    """
    SELECT changed_at::DATE AS changed_on, cluster_id, count(*) AS size, sum(sq_dist) AS error,
           count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late
    FROM members GROUP BY ALL
    """,
)

CURRENT_CLUSTER_TOTALS = build_query(
    CURRENT_DOCS_CTE, MEMBERS_CTE, "SELECT cluster_id, size, error FROM clusters"
)
