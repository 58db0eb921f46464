-- The rules that the rows of `checked` break.
WITH wide AS (
    SELECT * REPLACE (x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z, price::DOUBLE AS price) FROM checked
),
numbers AS (
    FROM (SELECT stone_id, COLUMNS(['carat', 'depth_pct', 'table_pct', 'x', 'y', 'z', 'volume', 'price'])::DOUBLE
        FROM checked)
    UNPIVOT INCLUDE NULLS (value FOR name IN (carat, depth_pct, table_pct, x, y, z, volume, price))
),
labels AS (FROM checked UNPIVOT INCLUDE NULLS (label FOR grade IN (cut, color, clarity)))
SELECT stone_id, 'null_' || name AS rule, NULL::DOUBLE AS bad_number, NULL::VARCHAR AS bad_text
FROM numbers WHERE value IS NULL
UNION ALL
SELECT stone_id, 'null_' || grade, NULL, NULL FROM labels WHERE label IS NULL
UNION ALL
SELECT stone_id, 'range_' || name, value, NULL
FROM numbers JOIN ($ranges) USING (name) WHERE value NOT BETWEEN low::FLOAT AND high::FLOAT
UNION ALL
SELECT stone_id, 'scale_' || grade, NULL,
    label FROM labels ANTI JOIN ($scales) USING (grade, label) WHERE label IS NOT NULL
UNION ALL
SELECT stone_id, 'positive_' || name, value, NULL FROM numbers WHERE name IN ('volume', 'price') AND value <= 0
UNION ALL
SELECT stone_id, 'volume_product', volume, NULL FROM wide WHERE abs(volume - x * y * z) > 0.001 + 0.001 * abs(x * y * z)
UNION ALL
SELECT stone_id, 'depth_geometry', depth_pct, NULL
FROM wide WHERE depth_pct + z IS NOT NULL AND (x + y = 0 OR abs(depth_pct - 2 * z / (x + y) * 100) > 2)
UNION ALL
SELECT stone_id, 'z_is_carat', z, NULL FROM checked WHERE z = carat
UNION ALL
SELECT stone_id, 'y_is_depth', y, NULL FROM checked WHERE y = depth_pct
UNION ALL
SELECT stone_id, 'unique_rows', NULL, NULL
FROM checked
QUALIFY count(*) OVER (PARTITION BY carat, cut, color, clarity, depth_pct, table_pct, x, y, z, volume, price) > 1
