SELECT measure, grade, label, count(*) AS n_outliers,
    count(*) / sum(count(*)) OVER (PARTITION BY measure, grade) AS share
FROM ($fenced_measures) UNPIVOT (label FOR grade IN (cut, color, clarity))
WHERE value < low_fence OR value > high_fence
GROUP BY measure, grade, label
