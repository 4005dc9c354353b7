"""DuckDB equivalents of the queries on the `pages` table, limited to what SQL can express."""

URL_RULE_MATCHES = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY length(r.host || r.path) DESC) = 1
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN id IS NULL THEN 'response' ELSE 'revisit' END AS record_type, id AS refers_to
FROM originals
"""
