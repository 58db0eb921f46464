SELECT
    study_id, model_name, metric,
    max(score) FILTER (phase = 'train') AS train_score,
    avg(score) FILTER (phase = 'cv') AS cv_score,
    max(score) FILTER (phase = 'test') AS test_score
FROM (FROM ($phase_scores) WHERE phase IN ('train', 'test') UNION ALL BY NAME FROM ($fold_scores))
UNPIVOT INCLUDE NULLS (score FOR metric IN (mae, rmse, mape_pct, r2))
GROUP BY ALL
