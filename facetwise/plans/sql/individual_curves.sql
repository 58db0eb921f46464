WITH grid AS MATERIALIZED (
    SELECT input_name, point_no, low + point_no * (high - low) / 19 AS grid_value
    FROM (SELECT *, unnest(range(20)) AS point_no FROM ($sweep_spans))
),
curves AS (
    SELECT stone_id, input_name, list(predicted_price ORDER BY point_no) AS prices FROM ($swept_prices) GROUP BY ALL
)
SELECT stone_id, input_name, prices[1] AS start_price, [price - prices[1] FOR price IN prices] AS changes
FROM curves
