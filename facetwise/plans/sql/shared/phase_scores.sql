SELECT study_id, model_name, phase, count(*) AS n_rows, $scores
FROM ($scorable_estimates)
GROUP BY study_id, model_name, phase
