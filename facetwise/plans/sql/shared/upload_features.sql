-- Each data line's valid fields, read through the first column of each exact name.
WITH cells AS MATERIALIZED ($upload_cells),
written AS (
    SELECT upload_id, line_no, name, text
    FROM cells
    LEFT JOIN (SELECT upload_id, text AS name,
        min(column_no) AS column_no FROM cells WHERE line_no IS NULL GROUP BY ALL)
        USING (upload_id, column_no)
    WHERE line_no IS NOT NULL
)
SELECT upload_id, line_no, $valid_inputs
FROM ($judged_cells)
GROUP BY upload_id, line_no
