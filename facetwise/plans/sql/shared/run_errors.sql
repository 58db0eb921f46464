SELECT *, $number_in_text AS error
FROM (SELECT DISTINCT *, if(json_valid(metrics_json), metrics_json, '{}') ->> '/mape_pct' AS text FROM training_runs)
