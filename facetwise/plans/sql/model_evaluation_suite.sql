WITH samples AS (
    SELECT {'study_id': study_id, 'model_name': model_name} AS series, phase AS side, predicted_price AS value
    FROM ($scorable_estimates)
),
scores AS ($phase_scores)
SELECT
    study_id, model_name, train.rmse AS train_rmse, test.rmse AS test_rmse,
    100 * (test.rmse - train.rmse) / nullif(train.rmse, 0) AS rmse_change_pct,
    100 * (test.mae - train.mae) / nullif(train.mae, 0) AS mae_change_pct,
    test.rmse > 1.1 * train.rmse OR test.mae > 1.1 * train.mae AS degraded,
    ks AS prediction_ks
FROM scores AS train
JOIN scores AS test USING (study_id, model_name)
JOIN (SELECT series.*, ks FROM ($ks_distances)) USING (study_id, model_name)
WHERE train.phase = 'train' AND test.phase = 'test'
