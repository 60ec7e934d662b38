"""DuckDB reference queries for the diagnostic jobs."""

from themeloom.plans.shared_sql import LINE_DOCS_CTE, MEMBERS_CTE, build_query

EXEMPLARS = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist, doc_id)::INT AS doc_rank,
           doc_id AS line_id, sq_dist, line
    FROM members QUALIFY doc_rank <= 5
    """,
)

OUTLIERS = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    far AS (
        SELECT doc_id, cluster_id, sqrt(sq_dist) AS distance,
               sq_dist / sum(sq_dist) OVER own AS error_share
        FROM members WINDOW own AS (PARTITION BY cluster_id)
        QUALIFY distance > avg(distance) OVER own + 3 * stddev_pop(distance) OVER own + 1e-9
    )""",
    """
    sides AS (
        SELECT doc_id, term, n FROM far JOIN counts USING (doc_id)
        UNION ALL
        SELECT doc_id, term, -weight FROM far JOIN saved_centroids USING (cluster_id)
    )""",
    "gaps AS (SELECT doc_id, term, abs(sum(n)) AS gap FROM sides GROUP BY ALL)",
    """
    SELECT doc_id AS line_id, cluster_id, distance, error_share,
           first(term ORDER BY gap DESC, term) AS main_term
    FROM far JOIN gaps USING (doc_id) GROUP BY ALL
    """,
)

DISTINCTIVE_TERMS = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    gaps AS (
        SELECT cluster_id, term, count(*) AS df_in, df - df_in AS df_out,
               df_in / size - coalesce(df_out / nullif(n_docs - size, 0), 0) AS gap
        FROM members JOIN counts USING (doc_id) JOIN vocabulary USING (term)
             JOIN clusters USING (cluster_id)
        GROUP BY cluster_id, term, df, size, n_docs
    )""",
    """
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(gap, 9) DESC, term)::INT
               AS term_rank,
           term, df_in, df_out, gap
    FROM gaps QUALIFY term_rank <= 10
    """,
)

TERM_COHERENCE = build_query(
    LINE_DOCS_CTE,
    MEMBERS_CTE,
    """
    holders AS (
        SELECT cluster_id, term, coalesce(list(doc_id) FILTER (n > 0), []) AS ids,
               (SELECT greatest(count(*), 1) FROM docs) AS n_docs
        FROM (SELECT cluster_id, unnest(top_terms) AS term FROM centroids)
             LEFT JOIN counts USING (term)
        GROUP BY cluster_id, term
    )""",
    """
    shares AS (
        SELECT cluster_id, len(list_intersect(one.ids, other.ids)) / one.n_docs AS together,
               len(one.ids) / one.n_docs * len(other.ids) / one.n_docs AS by_chance,
               CASE together WHEN 0 THEN -1 WHEN 1 THEN 1
                             ELSE ln(together / by_chance) / -ln(together) END AS information
        FROM holders AS one JOIN holders AS other USING (cluster_id) WHERE one.term < other.term
    )""",
    """
    SELECT cluster_id, top_terms AS terms, list_unique(flatten(list(ids)))::BIGINT AS n_docs,
           (SELECT avg(information) FROM shares WHERE cluster_id = centroids.cluster_id)
               AS coherence
    FROM centroids JOIN holders USING (cluster_id) GROUP BY cluster_id, top_terms
    """,
)
