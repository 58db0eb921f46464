WITH cells AS (
    SELECT *, (a + b) * sum(a) OVER whole / sum(a + b) OVER whole AS expected_a, a + b - expected_a AS expected_b
    FROM ($split_labels)
    WINDOW whole AS (PARTITION BY split_id, grade)
)
SELECT
    split_id, grade, sum(a + b)::BIGINT AS n_rows, count(*) FILTER (a + b > 0) AS n_labels,
    CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN
        sqrt(sum(pow(a - expected_a, 2) / expected_a + pow(b - expected_b, 2) / expected_b) FILTER (a + b > 0) / n_rows)
    END AS cramers_v,
    coalesce(cramers_v < 0.2, false) AS passed
FROM cells
GROUP BY split_id, grade
