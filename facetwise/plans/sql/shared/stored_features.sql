carat::FLOAT AS carat, cut, color, clarity, depth_pct::FLOAT AS depth_pct, table_pct::FLOAT AS table_pct,
x::FLOAT AS x, y::FLOAT AS y, z::FLOAT AS z, volume::FLOAT AS volume, trunc(price)::BIGINT AS price
