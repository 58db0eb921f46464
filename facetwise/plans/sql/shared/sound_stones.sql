SELECT
    stone_id, carat::DOUBLE AS carat, cut, color, clarity, depth_pct::DOUBLE AS depth_pct,
    table_pct::DOUBLE AS table_pct, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z, volume::DOUBLE AS volume,
    price, if(stone_id % 5 = 0, 'test', 'train') AS side
FROM stone_features AS stone
WHERE stone.carat BETWEEN '0.2'::FLOAT AND '5.01'::FLOAT
    AND stone.depth_pct BETWEEN 43 AND 79
    AND stone.table_pct BETWEEN 43 AND 95
    AND stone.x > 0 AND stone.x <= '10.74'::FLOAT
    AND stone.y > 0 AND stone.y <= '58.9'::FLOAT
    AND stone.z > 0 AND stone.z <= '31.8'::FLOAT
    AND cut IN ('Fair', 'Good', 'Very Good', 'Premium', 'Ideal')
    AND color IN ('J', 'I', 'H', 'G', 'F', 'E', 'D')
    AND clarity IN ('I1', 'SI2', 'SI1', 'VS2', 'VS1', 'VVS2', 'VVS1', 'IF')
    AND isfinite(stone.volume) AND stone.volume > 0 AND price > 0
