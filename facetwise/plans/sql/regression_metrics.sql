SELECT
    study_id, model_name, phase, coalesce(scored.n_rows, 0) AS n_rows, n_all - coalesce(scored.n_rows, 0) AS n_skipped,
    mae, rmse, mape_pct, r2
FROM (SELECT study_id, model_name, phase, count(*) AS n_all FROM trial_estimates GROUP BY ALL)
LEFT JOIN ($phase_scores) AS scored USING (study_id, model_name, phase)
