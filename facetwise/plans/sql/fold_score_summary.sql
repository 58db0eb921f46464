SELECT
    study_id, model_name, metric, count(*)::INT AS n_folds, list(score ORDER BY fold) AS fold_scores,
    avg(score) AS mean_score, stddev_pop(score) AS std_score
FROM ($fold_scores) UNPIVOT (score FOR metric IN (mae, rmse, mape_pct, r2))
GROUP BY study_id, model_name, metric
