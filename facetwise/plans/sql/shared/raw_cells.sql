WITH written AS (
    FROM stones_raw
    UNPIVOT INCLUDE NULLS (text FOR name IN (carat, cut, color, clarity, depth_pct, table_pct, x, y, z, price))
)
$judged_cells
