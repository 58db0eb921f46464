SELECT model_name, run_id, coalesce(error, 7.4) AS mape_pct, error IS NULL AS is_default
FROM (SELECT DISTINCT model_name FROM training_runs)
LEFT JOIN (
    FROM ($run_errors)
    WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY finished_at DESC, run_id DESC) = 1
) USING (model_name)
