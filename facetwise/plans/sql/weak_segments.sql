WITH pairs AS (
    SELECT carat, cut, color, clarity, count(*) AS n_rows, avg(error) AS mape_pct, mape_pct / max(overall) AS ratio
    FROM ($stone_errors)
    GROUP BY GROUPING SETS ((carat, cut), (carat, color), (carat, clarity), (cut, color), (cut, clarity),
        (color, clarity))
)
SELECT
    array_to_string(
        list_filter(['carat', 'cut', 'color', 'clarity'], lambda name, i: [carat, cut, color, clarity][i] IS NOT NULL),
        ':'
    ) AS dimension,
    concat_ws(':', carat, cut, color, clarity) AS segment,
    n_rows, mape_pct, ratio,
    row_number() OVER (ORDER BY mape_pct DESC, dimension, segment)::INT AS place
FROM pairs
WHERE ratio > 1.25 AND n_rows >= 20
