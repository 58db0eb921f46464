WITH subject AS MATERIALIZED (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(listed_at)))::DATE AS month_start
    FROM ($raw_stones)
    WHERE listed_at IS NOT NULL AND has_fields AND price > 0
),
samples(series, side, value) AS (
    SELECT month_start, 'test', price FROM subject
    UNION ALL
    SELECT months.month_start, 'train', price
    FROM (SELECT DISTINCT month_start FROM subject) AS months
    JOIN subject ON subject.month_start = (SELECT min(month_start) FROM subject)
)
SELECT
    month_start, count(*) AS n_rows, avg(abs(predicted_price - price)) AS mae,
    avg(100 * abs(predicted_price - price) / price) AS mape_pct,
    avg(100 * (predicted_price - price) / price) AS bias_pct,
    ks AS price_ks, ks >= 0.15 AS drifted
FROM ($model_prices) JOIN ($ks_distances) ON series = month_start
GROUP BY month_start, ks
