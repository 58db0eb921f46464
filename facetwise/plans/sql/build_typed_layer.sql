WITH typed AS (
    SELECT
        row_id, TRY_CAST(carat AS FLOAT) AS carat, cut, color, clarity, TRY_CAST(depth_pct AS FLOAT) AS depth_pct,
        TRY_CAST(table_pct AS FLOAT) AS table_pct, TRY_CAST(price AS BIGINT) AS price,
        TRY_CAST(x AS FLOAT) AS x, TRY_CAST(y AS FLOAT) AS y, TRY_CAST(z AS FLOAT) AS z
    FROM stones_raw
    WHERE row_id IN (SELECT row_id FROM ($pattern_cells) GROUP BY row_id HAVING bool_and(well_written))
)
FROM typed
WHERE isfinite(depth_pct) AND isfinite(table_pct) AND price IS NOT NULL
