WITH headers AS (
    SELECT upload_id, readable, list(text) AS names FROM ($upload_cells) WHERE line_no IS NULL GROUP BY ALL
),
contents AS (
    SELECT
        upload_id, count(*) AS n,
        [count(carat), count(depth_pct), count(table_pct), count(volume), count(cut), count(color),
            count(clarity)] AS usable
    FROM ($upload_features)
    GROUP BY upload_id
),
faults AS (
    SELECT
        *,
        list_filter($field_names, lambda name: NOT list_contains(names, name)) AS lacking,
        list_filter($input_names, lambda name, i: usable[i] = 0) AS unusable
    FROM headers LEFT JOIN contents USING (upload_id)
)
SELECT
    upload_id,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        WHEN list_contains(names, 'predicted_price') THEN 'reserved_column'
        WHEN n IS NULL THEN 'no_rows'
        WHEN len(unusable) > 0 THEN 'unusable_input'
        ELSE 'admitted'
    END AS verdict,
    CASE verdict WHEN 'missing_columns' THEN lacking WHEN 'unusable_input' THEN unusable ELSE [] END AS culprits,
    coalesce(n, 0) AS n_lines
FROM faults
