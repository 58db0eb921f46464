WITH explained AS MATERIALIZED (SELECT input_name, input_no, value, carat, part FROM ($stone_contributions)),
cuts AS (
    SELECT input_name, list(DISTINCT ($quantile)) AS edges
    FROM (
        SELECT *, unnest(range(1, 20)) AS step, 20 AS steps
        FROM (SELECT input_name, list(value ORDER BY value) AS sorted FROM explained GROUP BY input_name)
    )
    GROUP BY input_name
)
SELECT
    input_name, if(input_no < 4, len(list_filter(edges, lambda edge: edge < value)), value)::INT AS bin_no,
    count(*) AS n_rows, avg(value) AS mean_value, avg(carat) AS mean_carat,
    avg(part) AS mean_contribution, min(part) AS min_contribution, max(part) AS max_contribution
FROM explained JOIN cuts USING (input_name)
GROUP BY input_name, bin_no
