WITH scoped AS (SELECT *, unnest([side, 'all']) AS scope FROM ($split_values) WHERE price IS NOT NULL),
observed AS (
    SELECT {'split_id': split_id, 'input_name': name, 'scope': scope} AS series, row_key, price, value, label
    FROM (
        FROM scoped UNPIVOT (value FOR name IN (carat, depth_pct, table_pct, volume))
        UNION ALL BY NAME
        FROM scoped UNPIVOT (label FOR name IN (cut, color, clarity))
    )
)
SELECT
    split_id, input_name,
    max(power) FILTER (scope = 'train') AS train_power,
    max(power) FILTER (scope = 'test') AS test_power,
    max(power) FILTER (scope = 'all') AS all_power,
    abs(train_power - test_power) AS shift,
    coalesce(shift < 0.2, false) AS passed
FROM (SELECT DISTINCT split_id, unnest($input_names) AS input_name FROM split_rows)
LEFT JOIN (SELECT series.*, power FROM ($powers)) USING (split_id, input_name)
GROUP BY split_id, input_name
