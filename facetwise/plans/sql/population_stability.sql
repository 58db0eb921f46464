WITH numbers AS (
    FROM ($split_values) UNPIVOT INCLUDE NULLS (value FOR column_name IN (carat, depth_pct, table_pct, volume))
),
sides AS (
    SELECT
        split_id, column_name, count(value) FILTER (side = 'train') AS n_train,
        count(value) FILTER (side = 'test') AS n_test,
        list(value ORDER BY value) FILTER (side = 'train' AND value IS NOT NULL) AS sorted
    FROM numbers
    GROUP BY ALL
),
cuts AS (
    SELECT split_id, column_name, n_train, n_test, list(DISTINCT ($quantile)) AS edges
    FROM (SELECT *, unnest(range(1, 10)) AS step, 10 AS steps FROM sides WHERE n_train > 0 AND n_test > 0)
    GROUP BY ALL
),
bins AS (
    SELECT
        split_id, column_name, len(edges) + 1 AS n_bins,
        greatest(count(value) FILTER (side = 'train') / n_train, 0.0001) AS a,
        greatest(count(value) FILTER (side = 'test') / n_test, 0.0001) AS b
    FROM numbers JOIN cuts USING (split_id, column_name)
    GROUP BY split_id, column_name, edges, n_train, n_test, len(list_filter(edges, lambda edge: edge < value))
)
SELECT split_id, column_name, max(n_bins)::INT AS n_bins, sum((b - a) * ln(b / a)) AS psi,
    coalesce(psi < 0.2, false) AS passed
FROM sides LEFT JOIN bins USING (split_id, column_name)
GROUP BY split_id, column_name
