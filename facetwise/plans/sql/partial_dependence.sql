WITH grid AS MATERIALIZED (
    SELECT input_name, point_no, low + point_no * (high - low) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM ($sweep_spans))
)
SELECT
    input_name, point_no, grid_value, avg(predicted_price) AS mean_price,
    mean_price - first(mean_price) OVER (PARTITION BY input_name ORDER BY point_no) AS centred_price
FROM ($swept_prices)
GROUP BY input_name, point_no, grid_value
