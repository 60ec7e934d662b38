"""Shared CTEs for building the jobs' DuckDB reference queries.

The queries in the `*_sql` modules define each job's expected output in plain SQL. Tests run them on
small tables and compare the results; the jobs themselves never use them.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from common table expressions followed by the final SELECT."""
    return f"WITH {', '.join(parts[:-1])} {parts[-1]}"


def tokenize_sql(column: str) -> str:
    """Return a SQL expression that splits a text column into a list of normalized tokens."""
    whitespace = r" \t\n\x0B\f\r"
    punctuation_pattern = rf"[^\p{{L}}\p{{N}}_{whitespace}]"
    cleaned = f"lower(regexp_replace(coalesce({column}, ''), '{punctuation_pattern}', '', 'g'))"
    return f"list_filter(string_split_regex({cleaned}, '[{whitespace}]'), lambda w: w <> '')"


def long_texts_cte(source: str, id_column: str, name: str = "docs") -> str:
    """Build a CTE of the distinct rows with more than 50 tokens, adding `doc_id` and `terms`."""
    return f"""
{name} AS (
    SELECT DISTINCT *, {id_column} AS doc_id, {tokenize_sql("text")} AS terms
    FROM {source} WHERE len(terms) > 50
)"""


REVIEW_DOCS_CTE = long_texts_cte("reviews", "review_id")
CHANGE_DOCS_CTE = long_texts_cte(
    "(FROM review_updates WHERE NOT is_deleted)", "change_id"
)

LINE_DOCS_CTE = """
docs AS (
    SELECT line_id AS doc_id, line,
           CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS terms
    FROM review_lines
)"""

CURRENT_REVIEWS_CTE = """
last_changes AS (
    FROM review_updates
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_reviews AS (
    SELECT review_id, text, change_id FROM last_changes WHERE NOT is_deleted
    UNION ALL
    SELECT review_id, text, NULL FROM reviews ANTI JOIN last_changes USING (review_id)
)"""

CURRENT_DOCS_CTE = (
    f"{CURRENT_REVIEWS_CTE}, {long_texts_cte('current_reviews', 'review_id')}"
)

STOP_WORDS_CTE = (
    f"stops AS (SELECT DISTINCT unnest({tokenize_sql('word')}) AS term FROM stop_words)"
)

COUNTS_CTE = """
tokens AS (
    SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS place FROM docs
),
counts AS (SELECT doc_id, term, count(*) AS n, min(place) AS first_pos FROM tokens GROUP BY ALL),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, sum(n)::BIGINT AS occurrences,
           (SELECT count(*) FROM docs) AS n_docs, count(*) AS df, min(doc_id) AS first_doc_id
    FROM counts GROUP BY term
)"""

WEIGHTS_CTE = f"""{COUNTS_CTE},
weights AS (
    SELECT *, n / max(n) OVER (PARTITION BY doc_id) AS tf, ln(n_docs / df) AS idf,
           tf * idf AS weight
    FROM counts JOIN vocabulary USING (term)
)"""

MEMBERS_CTE = f"""{COUNTS_CTE},
centroids AS (
    SELECT cluster_id, sum(weight * weight) AS sq_norm,
           list(term ORDER BY weight, term)[-10:] AS top_terms
    FROM saved_centroids GROUP BY cluster_id
),
candidates AS (
    SELECT doc_id, unnest((SELECT list(cluster_id) FROM centroids)) AS cluster_id FROM docs
),
distances AS (
    SELECT doc_id, cluster_id,
           sq_norm + coalesce(sum(n * n - 2 * n * coalesce(weight, 0)), 0) AS sq_dist,
           row_number() OVER (PARTITION BY doc_id ORDER BY sq_dist, cluster_id) AS choice
    FROM candidates JOIN centroids USING (cluster_id) LEFT JOIN counts USING (doc_id)
         LEFT JOIN saved_centroids USING (cluster_id, term)
    GROUP BY doc_id, cluster_id, sq_norm
),
members AS (SELECT * FROM docs JOIN distances USING (doc_id) WHERE choice = 1),
clusters AS (
    SELECT cluster_id, count(doc_id) AS size, coalesce(sum(sq_dist), 0) AS error, top_terms
    FROM centroids LEFT JOIN members USING (cluster_id) GROUP BY ALL
)"""
