SELECT column_name AS input_name, quantile_cont(value, 0.05) AS low, quantile_cont(value, 0.95) AS high
FROM ($sound_numbers)
WHERE column_name IN ('carat', 'depth_pct', 'table_pct')
GROUP BY ALL
