WITH names AS (SELECT unnest(['carat', 'depth_pct', 'table_pct', 'x', 'y', 'z', 'volume', 'price']) AS name),
numbers AS (
    FROM (SELECT * REPLACE (price::DOUBLE AS price) FROM ($sound_stones))
    UNPIVOT (value FOR name IN (carat, depth_pct, table_pct, x, y, z, volume, price))
),
defined AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.value, b.value) AS correlation
    FROM numbers AS a JOIN numbers AS b USING (stone_id)
    GROUP BY a.name, b.name
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a, names AS b)
LEFT JOIN defined USING (column_a, column_b)
