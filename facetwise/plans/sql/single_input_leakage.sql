WITH observed AS (
    SELECT series, stone_id AS row_key, price::DOUBLE AS price, value, label
    FROM (
        FROM ($sound_stones) UNPIVOT (value FOR series IN (carat, depth_pct, table_pct, x, y, z, volume))
        UNION ALL BY NAME
        FROM ($sound_stones) UNPIVOT (label FOR series IN (cut, color, clarity))
    )
)
SELECT series AS input_name, power, coalesce(power > 0.8, false) AS flagged
FROM ($powers)
