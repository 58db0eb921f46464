-- One row per catalog row, with null for every field that is not valid.
SELECT
    row_id,
    source_id,
    listed_at,
    max(number) FILTER (name = 'carat' AND valid) AS carat,
    max(text) FILTER (name = 'cut' AND valid) AS cut,
    max(text) FILTER (name = 'color' AND valid) AS color,
    max(text) FILTER (name = 'clarity' AND valid) AS clarity,
    max(number) FILTER (name = 'depth_pct' AND valid) AS depth_pct,
    max(number) FILTER (name = 'table_pct' AND valid) AS table_pct,
    max(number) FILTER (name = 'x' AND valid) AS x,
    max(number) FILTER (name = 'y' AND valid) AS y,
    max(number) FILTER (name = 'z' AND valid) AS z,
    max(number) FILTER (name = 'price') AS price,
    count(*) FILTER (valid) = 9 AS has_fields,
    x * y * z AS volume,
    z = carat OR y = depth_pct AS swapped,
    abs(depth_pct - 2 * z / (x + y) * 100) > 1 AS contradicting
FROM ($raw_cells)
GROUP BY row_id, source_id, listed_at
