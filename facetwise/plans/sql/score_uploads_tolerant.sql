WITH cells AS MATERIALIZED (
    SELECT
        *,
        trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed,
        translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM ($upload_cells)
    WHERE readable
),
fields AS (
    SELECT upload_id, folded AS name, min(column_no) AS column_no
    FROM cells
    WHERE line_no IS NULL AND list_contains($field_names, folded)
    GROUP BY upload_id, folded
    QUALIFY count(*) OVER (PARTITION BY upload_id) = 9
),
forgiven AS (
    SELECT
        upload_id, line_no, name, $number_in_text AS number, cells.text NOT IN $missing_tokens AS valid,
        coalesce(label, trimmed) AS text
    FROM cells
    SEMI JOIN (SELECT upload_id FROM fields) USING (upload_id)
    LEFT JOIN fields USING (upload_id, column_no)
    LEFT JOIN ($scales) ON grade = name AND lower(label) = folded
    WHERE line_no IS NOT NULL
),
subject AS (SELECT upload_id, line_no, $valid_inputs FROM forgiven GROUP BY upload_id, line_no)
SELECT upload_id, line_no, cut, color, clarity, coalesce(carat < 1, false) AS small_stone, predicted_price
FROM ($model_prices)
