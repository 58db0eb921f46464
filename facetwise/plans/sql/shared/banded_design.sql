-- The rows of `design` (fit, bands, side, ...) with their rate, and their band among the train edges.
WITH cuts AS (
    SELECT fit, list_sort(list(DISTINCT ($quantile))) AS edges
    FROM (
        SELECT *, unnest(range(steps + 1)) AS step
        FROM (SELECT fit, bands AS steps,
            list(carat ORDER BY carat) AS sorted FROM design WHERE side = 'train' GROUP BY ALL)
    )
    GROUP BY fit
)
SELECT
    *,
    if(side = 'train', price / carat, NULL) AS rate,
    greatest(len(edges) - 1, 1) AS top_band,
    least(greatest(len(list_filter(edges, lambda edge: edge < carat)), 1), top_band) AS band
FROM design JOIN cuts USING (fit)
