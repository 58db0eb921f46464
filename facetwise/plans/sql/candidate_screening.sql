SELECT
    study_id, model_name,
    max(r2) FILTER (phase = 'train') AS train_r2,
    max(r2) FILTER (phase = 'test') AS test_r2,
    train_r2 - test_r2 AS r2_gap,
    coalesce(r2_gap > 0.03, false) AS overfitted,
    coalesce(test_r2 < 0.84, false) AS weak,
    r2_gap IS NOT NULL AND NOT overfitted AND NOT weak AS kept,
    row_number() OVER (PARTITION BY study_id ORDER BY test_r2 DESC NULLS LAST, model_name)::INT AS place
FROM ($phase_scores)
WHERE phase IN ('train', 'test')
GROUP BY study_id, model_name
