WITH grid AS MATERIALIZED (
    SELECT grade AS input_name, label, grade_rank AS point_no, grade_rank AS grid_value FROM ($scales)
)
SELECT
    input_name AS grade, label, point_no AS grade_rank, avg(predicted_price) AS mean_price,
    100 * (mean_price / lag(mean_price) OVER (PARTITION BY input_name ORDER BY point_no) - 1) AS step_pct
FROM ($swept_prices) JOIN grid USING (input_name, point_no)
GROUP BY input_name, label, point_no
