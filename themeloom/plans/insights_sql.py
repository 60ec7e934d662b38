"""DuckDB reference queries for the expected output of the insight jobs."""

from themeloom.plans.shared_sql import MEMBERS_CTE, REVIEW_DOCS_CTE, build_query

RATING_PROFILE = build_query(
    REVIEW_DOCS_CTE,
    MEMBERS_CTE,
    "rated AS (SELECT *, CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS rating FROM members)",
    """
    SELECT cluster_id, count(*) AS size, count(DISTINCT user_id) AS n_users,
           count(DISTINCT business_id) AS n_businesses, count(rating) AS n_rated,
           avg(rating) AS mean_stars, avg((rating <= 2)::INT) AS low_share,
           coalesce(sum(useful), 0)::BIGINT AS useful_votes
    FROM rated GROUP BY cluster_id
    """,
)

CATEGORY_MIX = build_query(
    REVIEW_DOCS_CTE,
    MEMBERS_CTE,
    "listed AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses)",
    """
    SELECT cluster_id, category, count(*) AS n_docs, n_docs / size AS share,
           share / (sum(n_docs) OVER (PARTITION BY category) / (SELECT count(*) FROM docs)) AS lift
    FROM members JOIN clusters USING (cluster_id)
         LEFT JOIN (FROM listed WHERE category IS NOT NULL) USING (business_id)
    GROUP BY cluster_id, category, size
    """,
)

MONTHLY_TREND = build_query(
    REVIEW_DOCS_CTE,
    MEMBERS_CTE,
    """
    dated AS (
        SELECT date_trunc('month', posted_at)::DATE AS month_start, cluster_id, sq_dist
        FROM members WHERE posted_at IS NOT NULL
    )""",
    """
    grid AS (
        SELECT DISTINCT month_start, unnest((SELECT list(cluster_id) FROM centroids)) AS cluster_id
        FROM dated
    )""",
    """
    cells AS (
        SELECT month_start, cluster_id, count(sq_dist) AS size, avg(sq_dist) AS mean_error
        FROM grid LEFT JOIN dated USING (month_start, cluster_id) GROUP BY ALL
    )""",
    """
    SELECT now.month_start, now.cluster_id, now.size,
           now.size / sum(now.size) OVER (PARTITION BY now.month_start) AS share, now.mean_error,
           now.size - earlier.size AS size_change
    FROM cells AS now LEFT JOIN cells AS earlier
         ON earlier.cluster_id = now.cluster_id
         AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
    """,
)
