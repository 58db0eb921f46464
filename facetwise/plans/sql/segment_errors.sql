SELECT
    dimension, segment, count(*) AS n_rows, avg(error) AS mape_pct, mape_pct / nullif(max(overall), 0) AS ratio,
    row_number() OVER (ORDER BY mape_pct DESC, dimension, segment)::INT AS place
FROM ($stone_errors) UNPIVOT (segment FOR dimension IN (carat, cut, color, clarity))
GROUP BY dimension, segment
