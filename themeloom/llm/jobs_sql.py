"""DuckDB reference queries that define the expected output of selected jobs."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached(doc_id, from_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, from_id FROM reached JOIN links USING (doc_id) WHERE from_id < other_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    (SELECT min(from_id) FROM reached WHERE reached.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = d.doc_id) AS n_links
FROM documents d LEFT JOIN sizes USING (doc_id)
"""

URL_VERDICTS = r"""
WITH
places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites(verdict, site, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
patterns(pattern) AS (VALUES
    ('^casino^'), ('^poker^'), ('^bets^'), ('^betting^'), ('^cheap^pills^'), ('^viagra^'),
    ('^adult^'), ('^porn^'), ('^xxx^'), ('^spam^'), ('^ads^track*'), ('^adserver^'),
    ('/wp-login.php^')),
fitted AS (
    SELECT *,
        (SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix))
         FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
        (SELECT max(pattern) FROM patterns WHERE regexp_matches(
            ' ' || host || path || ' ',
            replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '[^a-z0-9]'),
            'is')) AS pattern
    FROM places)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, pattern, NULL) AS pattern
FROM fitted
"""
