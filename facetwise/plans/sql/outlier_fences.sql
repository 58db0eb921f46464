SELECT
    measure, low_fence, high_fence,
    count(*) FILTER (value < low_fence) AS n_below,
    count(*) FILTER (value > high_fence) AS n_above,
    (n_below + n_above) / count(*) AS outlier_share
FROM ($fenced_measures)
GROUP BY measure, low_fence, high_fence
