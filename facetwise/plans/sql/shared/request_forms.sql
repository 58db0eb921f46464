WITH written AS (
    FROM (SELECT DISTINCT * FROM quote_requests)
    UNPIVOT INCLUDE NULLS (text FOR name IN (carat, cut, color, clarity, depth_pct, table_pct, x, y, z))
),
forms AS (
    SELECT
        request_id, $valid_inputs,
        map(list(name ORDER BY name), list(number ORDER BY name)) AS typed,
        list(name ORDER BY list_position($field_names, name)) FILTER (
            if(name IN ('cut', 'color', 'clarity'), NOT regexp_matches(coalesce(text, ''), '[^ \t-\r]'), number IS NULL)
        ) AS unusable,
        list('range_' || name ORDER BY list_position($field_names, name)) FILTER (out_of_range) AS range_notes
    FROM ($judged_cells)
    GROUP BY request_id
)
SELECT
    request_id AS id, * EXCLUDE (typed), coalesce(unusable, []) AS bad_fields, unusable IS NULL AS accepted,
    list_concat(
        range_notes,
        if(typed['carat'] < 1, ['small_stone'], []),
        if(
            typed['x'] > 0 AND typed['y'] > 0
                AND abs(typed['depth_pct'] - 2 * typed['z'] / (typed['x'] + typed['y']) * 100) > 2,
            ['geometry'], []
        )
    ) AS notes
FROM forms
