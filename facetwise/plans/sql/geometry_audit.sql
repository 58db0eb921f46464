WITH measured AS (
    SELECT *, 2 * z::DOUBLE / (x::DOUBLE + y::DOUBLE) * 100 AS implied, abs(implied - depth_pct) AS gap
    FROM ($present_features)
    WHERE carat IS NOT NULL AND x::DOUBLE + y::DOUBLE != 0 AND gap IS NOT NULL
)
SELECT
    count(*) AS n_rows,
    count(*) FILTER (round_even(implied, 0) = round_even(depth_pct::DOUBLE, 0)) AS n_rounded_match,
    avg((gap < 0.5)::INT) AS close_share,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    max(gap) AS max_gap,
    count(*) FILTER (z = carat) AS n_z_is_carat,
    count(*) FILTER (y = depth_pct) AS n_y_is_depth,
    avg((carat = 1)::INT) AS one_carat_share
FROM measured
