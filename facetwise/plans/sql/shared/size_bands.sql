WITH sound AS ($sound_stones),
cuts AS (
    SELECT list_sort(list(DISTINCT ($quantile))) AS edges
    FROM (SELECT sorted, unnest(range(7)) AS step,
        6 AS steps FROM (SELECT list(carat ORDER BY carat) AS sorted FROM sound))
),
banded AS (
    SELECT *, greatest(len(list_filter(edges, lambda edge: edge < carat)), 1)::INT AS bin_no
    FROM (SELECT *, (FROM cuts) AS edges FROM sound)
)
SELECT
    bin_no, edges[bin_no] AS low_edge, coalesce(edges[bin_no + 1], edges[1]) AS high_edge, count(*) AS n_rows,
    median(carat) AS carat, median(depth_pct) AS depth_pct, median(table_pct) AS table_pct,
    median(x) AS x, median(y) AS y, median(z) AS z
FROM banded
GROUP BY bin_no, edges
