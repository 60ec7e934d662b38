"""DuckDB reference queries for the expected output of the scoring jobs."""

from themeloom.plans.shared_sql import LINE_DOCS_CTE, MEMBERS_CTE, build_query

CENTROID_DISTANCES = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    "SELECT doc_id AS line_id, cluster_id, sqrt(sq_dist) AS distance FROM distances",
)

NEAREST_CENTROIDS = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    SELECT doc_id AS line_id, best.cluster_id, best.sq_dist, second.cluster_id AS second_id,
           second.sq_dist - best.sq_dist AS margin
    FROM members AS best LEFT JOIN (FROM distances WHERE choice = 2) AS second USING (doc_id)
    """,
)

SAVED_CLUSTER_SUMMARY = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    "SELECT cluster_id, size, error, top_terms AS terms, sum(error) OVER () AS wsse FROM clusters",
)

NESTED_REPORT = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    SELECT 'K-means' AS algorithm, coalesce(sum(error), 0) AS wsse,
           coalesce(list({'id': cluster_id, 'size': size, 'error': error, 'terms': top_terms}
                         ORDER BY cluster_id), []) AS clusters
    FROM clusters WHERE size > 0
    """,
)
