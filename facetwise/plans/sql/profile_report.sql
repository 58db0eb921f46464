SELECT
    column_name,
    'numeric' AS kind,
    count(value) AS n_present,
    count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct,
    count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (value < 0) AS n_negative,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    if(min(value) < max(value), skewness(value), NULL) AS skewness,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM ($present_numbers)
GROUP BY column_name
UNION ALL BY NAME
SELECT
    grade AS column_name,
    'grade' AS kind,
    sum(if(label IS NULL, 0, n))::BIGINT AS n_present,
    sum(if(label IS NULL, n, 0))::BIGINT AS n_missing,
    count(label) AS n_distinct,
    first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS top_label,
    max(n) FILTER (label IS NOT NULL) AS top_count
FROM (SELECT grade, label, count(*) AS n FROM ($present_labels) GROUP BY ALL)
GROUP BY grade
