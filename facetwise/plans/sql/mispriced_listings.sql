WITH subject AS MATERIALIZED (
    SELECT source_id, min(row_id) AS row_id, carat, cut, color, clarity, depth_pct, table_pct, x, y, z, volume, price
    FROM ($raw_stones)
    WHERE has_fields AND price > 0
    GROUP BY ALL
),
judged AS (SELECT *, 100 * (price - predicted_price) / predicted_price AS markup_pct FROM ($model_prices))
SELECT
    source_id,
    if(markup_pct > 0, 'over', 'under') AS direction,
    row_number() OVER (PARTITION BY source_id, direction ORDER BY abs(markup_pct) DESC, row_id)::INT AS place,
    row_id, price, predicted_price, markup_pct
FROM judged
WHERE abs(markup_pct) > 7.4
QUALIFY place <= 10
