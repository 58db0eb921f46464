WITH cells AS (
    SELECT source_id, name, CASE
        WHEN missing THEN 'missing'
        WHEN name IN ('cut', 'color', 'clarity') THEN if(valid, 'good', 'unreadable')
        WHEN number IS NULL THEN 'unreadable'
        WHEN name = 'price' OR valid THEN 'good'
        ELSE 'out_of_range'
    END AS state
    FROM ($raw_cells)
)
SELECT
    source_id,
    name AS column_name,
    count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'unreadable') AS n_unreadable,
    count(*) FILTER (state = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (state = 'good') AS n_good,
    (count(*) - n_good) / count(*) AS fault_share
FROM cells
GROUP BY source_id, name
