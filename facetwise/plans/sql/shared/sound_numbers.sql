FROM (SELECT * REPLACE (price::DOUBLE AS price) FROM ($sound_stones))
UNPIVOT (value FOR column_name IN (carat, depth_pct, table_pct, x, y, z, price))
