WITH sound AS ($sound_stones),
design AS (
    SELECT *, -1 AS fit, 10 AS bands FROM sound
    UNION ALL
    SELECT * REPLACE (if((floor(stone_id / 5) % 10 + 10) % 10 = fit, 'test', 'train') AS side), 10
    FROM (SELECT *, unnest(range(10)) AS fit FROM sound WHERE side = 'train')
),
scores AS (
    FROM (SELECT fit, side, $scores FROM ($rate_card) GROUP BY fit, side)
    UNPIVOT INCLUDE NULLS (score FOR metric IN (mae, rmse, mape_pct, r2))
)
SELECT
    metric,
    max(score) FILTER (fit = -1 AND side = 'train') AS train_score,
    coalesce(list(score ORDER BY fit) FILTER (fit >= 0 AND side = 'test' AND score IS NOT NULL), []) AS fold_scores,
    list_avg(fold_scores) AS cv_mean,
    list_stddev_samp(fold_scores) AS cv_std,
    max(score) FILTER (fit = -1 AND side = 'test') AS test_score
FROM (SELECT unnest(['mae', 'rmse', 'mape_pct', 'r2']) AS metric) LEFT JOIN scores USING (metric)
GROUP BY metric
