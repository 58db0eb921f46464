"""DuckDB SQL reference implementations of two corpus queries. The input tables must be registered as views."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rules.host || rules.path) DESC) = 1
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           nullif(max(page_id) FILTER (strlen(html) >= 1000) OVER (PARTITION BY html), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to, NULL::VARCHAR AS problem
FROM payloads
"""
