WITH masked AS (
    SELECT name AS column_name, if(missing, 'NaN', text
        .regexp_replace('[a-z]', 'l', 'g')
        .regexp_replace('[A-Z]', 'L', 'g')
        .regexp_replace('[0-9]', 'D', 'g')
        .regexp_replace('[\t-\r\x{85}\p{Z}]', 's', 'g')) AS mask
    FROM ($raw_cells)
)
SELECT column_name, mask, count(*) AS n_cells, count(*) / (SELECT count(*) FROM stones_raw) AS share
FROM masked
GROUP BY column_name, mask
