WITH forms AS (
    SELECT request_id, session_id, sha256(to_json(list({'field_name': name, 'field_text': text} ORDER BY name)))
        AS signature
    FROM (SELECT DISTINCT * FROM quote_requests)
    UNPIVOT INCLUDE NULLS (text FOR name IN (carat, cut, color, clarity, depth_pct, table_pct, x, y, z))
    GROUP BY request_id, session_id
)
SELECT min(request_id) AS first_request_id, signature, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM forms
GROUP BY signature
