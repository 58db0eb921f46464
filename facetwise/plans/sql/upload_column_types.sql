WITH cells AS MATERIALIZED (FROM ($upload_cells) WHERE readable),
body AS (SELECT *, $number_in_text AS number FROM cells WHERE line_no IS NOT NULL),
counts AS (
    SELECT
        upload_id, column_no, header.text AS column_name, n_lines,
        count(number) AS n_numbers,
        count(*) FILTER (number IS NULL AND body.text NOT IN $missing_tokens) AS n_other,
        count(number) FILTER (NOT regexp_matches(body.text, '[.eE]')
            AND TRY_CAST(body.text AS BIGINT) IS NOT NULL) AS n_whole
    FROM (FROM cells WHERE line_no IS NULL) AS header
    JOIN (SELECT upload_id, count(DISTINCT line_no) AS n_lines FROM cells GROUP BY upload_id) USING (upload_id)
    LEFT JOIN body USING (upload_id, column_no)
    GROUP BY ALL
)
SELECT
    upload_id, column_no, column_name, n_lines - n_numbers - n_other AS n_missing, n_numbers, n_other,
    CASE
        WHEN n_other > 0 THEN 'string'
        WHEN n_numbers = 0 THEN 'empty'
        WHEN n_missing = 0 AND n_whole = n_numbers THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    n_numbers > 0 AND n_other > 0 AS mixed
FROM counts
