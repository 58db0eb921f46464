WITH numbers AS (
    SELECT *, coalesce(value, median(value) FILTER (stone_id % 5 != 0) OVER (PARTITION BY column_name)) AS filled
    FROM ($present_numbers)
),
scaling AS (
    SELECT column_name, avg(filled) AS mean, if(min(filled) < max(filled), stddev_pop(filled), 1) AS std
    FROM numbers WHERE stone_id % 5 != 0 GROUP BY column_name
),
usual AS (
    SELECT grade, first(label ORDER BY n DESC, label) AS most_frequent
    FROM (SELECT grade, label, count(*) AS n FROM ($present_labels) WHERE stone_id % 5 != 0 AND label IS NOT NULL
        GROUP BY ALL)
    GROUP BY grade
),
cells(stone_id, name, input) AS (
    SELECT stone_id, column_name, (filled - mean) / std FROM numbers LEFT JOIN scaling USING (column_name)
    UNION ALL
    SELECT stone_id, written.grade, coalesce(grade_rank, -1)
    FROM ($present_labels) AS written
    JOIN usual USING (grade)
    LEFT JOIN ($scales) AS scales ON scales.grade = written.grade
        AND scales.label = coalesce(written.label, most_frequent)
)
SELECT
    stone_id,
    if(stone_id % 5 = 0, 'test', 'train') AS side,
    max(input) FILTER (name = 'carat') AS carat,
    max(input) FILTER (name = 'depth_pct') AS depth_pct,
    max(input) FILTER (name = 'table_pct') AS table_pct,
    max(input) FILTER (name = 'volume') AS volume,
    (max(input) FILTER (name = 'cut'))::INT AS cut_code,
    (max(input) FILTER (name = 'color'))::INT AS color_code,
    (max(input) FILTER (name = 'clarity'))::INT AS clarity_code
FROM cells
GROUP BY stone_id
