SELECT 'single_value' AS check_name, column_name AS subject, count(DISTINCT value)::DOUBLE AS score,
    score <= 1 AS flagged
FROM ($present_numbers) WHERE column_name != 'volume' GROUP BY column_name
UNION ALL
SELECT 'single_value', grade, count(DISTINCT label) AS score, score <= 1
FROM ($present_labels) GROUP BY grade
UNION ALL
SELECT 'special_text', grade, count(*) FILTER (NOT regexp_matches(label, '[A-Za-z0-9]')) / count(*) AS score, score > 0
FROM ($present_labels) GROUP BY grade
UNION ALL
SELECT
    'duplicates', 'all',
    1 - count(DISTINCT (carat, cut, color, clarity, depth_pct, table_pct, x, y, z, price)) / count(*) AS score,
    score > 0
FROM ($present_features)
UNION ALL
SELECT 'correlation', column_a || ':' || column_b, correlation, coalesce(abs(correlation) > 0.9, false)
FROM ($correlation_matrix)
JOIN ($ranges) AS a ON a.name = column_a
JOIN ($ranges) AS b ON b.name = column_b
WHERE a.place < b.place
