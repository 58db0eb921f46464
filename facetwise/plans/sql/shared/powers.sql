-- The predictive power per `series` of `observed` (series, row_key, price, and a value or a label).
WITH cuts AS (
    SELECT series, list($quantile) AS edges
    FROM (
        SELECT *, unnest(range(1, 10)) AS step, 10 AS steps
        FROM (SELECT series, list(value ORDER BY value) AS sorted FROM observed WHERE value IS NOT NULL GROUP BY series)
    )
    GROUP BY series
),
grouped AS MATERIALIZED (
    SELECT
        series, price, row_key % 2 = 0 AS even,
        coalesce(label, len(list_filter(edges, lambda edge: edge < value))::VARCHAR) AS bin
    FROM observed LEFT JOIN cuts USING (series)
)
SELECT
    series,
    CASE WHEN sum(abs(price - overall)) > 0 THEN
        greatest(0, 1 - sum(abs(price - coalesce(guess, overall))) / sum(abs(price - overall)))
    END AS power
FROM grouped
JOIN (SELECT series, median(price) AS overall FROM grouped GROUP BY series) USING (series)
LEFT JOIN (SELECT series, bin, NOT even AS even, median(price) AS guess FROM grouped GROUP BY ALL)
    USING (series, bin, even)
GROUP BY series
