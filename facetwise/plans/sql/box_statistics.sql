WITH numbers AS (
    SELECT column_name, 'all' AS grade, 'all' AS label, value FROM ($sound_numbers)
    UNION ALL
    SELECT 'price', grade, label, price FROM ($sound_labels)
),
boxes AS (
    SELECT
        column_name, grade, label, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers
    GROUP BY column_name, grade, label
)
SELECT
    column_name, grade, label, count(*) AS n_rows,
    least(min(value) FILTER (value >= low), q1) AS low_whisker,
    q1, median, q3,
    greatest(max(value) FILTER (value <= high), q3) AS high_whisker,
    count(*) FILTER (value < low OR value > high) AS n_outliers
FROM numbers JOIN boxes USING (column_name, grade, label)
GROUP BY column_name, grade, label, q1, median, q3
