WITH labels AS ($present_labels),
counts AS (
    SELECT a.grade AS row_grade, b.grade AS column_grade, a.label AS row_label, b.label AS column_label, count(*) AS n
    FROM labels AS a JOIN labels AS b USING (stone_id)
    GROUP BY ALL
),
cells AS (
    SELECT
        a.grade AS row_grade, b.grade AS column_grade, a.label AS row_label, b.label AS column_label,
        a.grade_rank AS row_rank, b.grade_rank AS column_rank
    FROM ($scales) AS a JOIN ($scales) AS b ON a.grade < b.grade
)
SELECT cells.*, coalesce(n, 0) AS n_rows
FROM cells LEFT JOIN counts USING (row_grade, column_grade, row_label, column_label)
