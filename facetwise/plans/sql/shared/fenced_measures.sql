SELECT *, column_name AS measure, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM ($sound_numbers)
JOIN (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM ($sound_numbers) GROUP BY column_name
) USING (column_name)
WHERE column_name != 'price'
