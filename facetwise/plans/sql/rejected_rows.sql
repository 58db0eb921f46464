WITH faults AS (
    SELECT row_id, list(name ORDER BY list_position($field_names || ['price'], name)) AS bad_columns
    FROM ($raw_cells)
    WHERE NOT if(name = 'price', coalesce(abs(number) < 1e18, false), valid)
    GROUP BY row_id
),
judged AS (
    SELECT *, min(row_id) OVER (PARTITION BY carat, cut, color, clarity, depth_pct, table_pct, x, y, z,
        price) AS first_id
    FROM ($raw_stones) LEFT JOIN faults USING (row_id)
)
SELECT
    row_id,
    source_id,
    CASE
        WHEN judged.bad_columns IS NOT NULL THEN 'invalid_cell'
        WHEN first_id < row_id THEN 'duplicate'
        WHEN swapped THEN 'column_swap'
        WHEN contradicting THEN 'geometry'
    END AS reason,
    coalesce(judged.bad_columns, []) AS bad_columns,
    if(reason = 'duplicate', first_id, NULL) AS duplicate_of
FROM judged
WHERE reason IS NOT NULL
