FROM (
    SELECT stone_id, COLUMNS(['carat', 'depth_pct', 'table_pct', 'x', 'y', 'z', 'volume', 'price'])::DOUBLE
    FROM ($present_features)
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (carat, depth_pct, table_pct, x, y, z, volume, price))
