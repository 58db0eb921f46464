SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY error, finished_at DESC, run_id DESC)::INT AS place,
    run_id,
    error AS mape_pct,
    coalesce(list_sort([p.param_name || '=' || coalesce(p.param_text, '') FOR p IN params IF p.param_name IS NOT NULL]),
        []) AS settings
FROM ($run_errors)
WHERE finished_at IS NOT NULL AND error IS NOT NULL
QUALIFY place <= 3
