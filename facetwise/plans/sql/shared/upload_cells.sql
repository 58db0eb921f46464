-- Every cell of every header (line_no null) and data line, and whether its upload is readable.
WITH records AS (
    SELECT upload_id, NULL AS line_no, coalesce(header_line, '') AS line_text FROM uploads
    UNION ALL
    SELECT upload_id, line_no, line_text FROM upload_lines SEMI JOIN uploads USING (upload_id)
    WHERE regexp_matches(line_text, '[^ \t-\r]')
),
split AS (
    SELECT
        *,
        regexp_matches(line_text, '[^ \t-\r]')
            AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_formed,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS cells
    FROM records
),
judged AS (
    SELECT *, bool_and(well_formed) OVER own AND max(len(cells)) OVER own = max(len(cells)) FILTER (line_no IS NULL)
        OVER own AS readable
    FROM split
    WINDOW own AS (PARTITION BY upload_id)
)
SELECT upload_id, line_no, readable, column_no, if(cell ^@ '"', replace(cell[2:-2], '""', '"'), cell) AS text
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS column_no FROM judged)
