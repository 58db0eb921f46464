SELECT
    grade, coalesce(label, 'NaN') AS label, grade_rank, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM stone_features) AS share
FROM ($present_labels) LEFT JOIN ($scales) USING (grade, label)
GROUP BY 1, 2, 3
