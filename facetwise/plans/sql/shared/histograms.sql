-- Histograms of `numbers` (column_name, value, bins).
WITH spans AS (
    SELECT
        column_name, bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM numbers
    GROUP BY column_name, bins
),
counts AS (
    SELECT column_name, least(floor(bins * (value - lo) / (hi - lo)), bins - 1)::INT AS bin_no, count(*) AS n
    FROM numbers JOIN spans USING (column_name, bins)
    GROUP BY ALL
)
SELECT
    column_name, bin_no, lo + bin_no * (hi - lo) / bins AS low_edge, lo + (bin_no + 1) * (hi - lo) / bins AS high_edge,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM spans) LEFT JOIN counts USING (column_name, bin_no)
