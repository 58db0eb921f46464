SELECT
    name AS column_name,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND NOT well_written) AS n_malformed,
    n::BIGINT AS n_expected,
    n_missing + n_malformed - n AS surplus,
    surplus = 0 AS as_expected
FROM (
    VALUES ('carat', 70), ('cut', 153), ('color', 227), ('clarity', 277), ('depth_pct', 307),
        ('table_pct', 251), ('price', 273), ('x', 142), ('y', 147), ('z', 54)
) AS expected(name, n)
LEFT JOIN ($pattern_cells) USING (name)
GROUP BY name, n
