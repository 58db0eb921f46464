SELECT
    name AS column_name,
    count(*) FILTER (missing) AS n_missing,
    count(number) AS n_numbers,
    count(*) - n_missing - n_numbers AS n_other,
    least(n_numbers, n_other) / nullif(n_numbers + n_other, 0) AS minority_share,
    n_numbers > 0 AND n_other > 0 AS mixed
FROM ($raw_cells)
GROUP BY name
