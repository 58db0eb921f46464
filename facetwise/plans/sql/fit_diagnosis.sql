SELECT
    study_id, model_name, train_score AS train_r2, cv_score AS cv_r2, test_score AS test_r2,
    CASE WHEN train_r2 - cv_r2 > 0.05 THEN 'overfitting' WHEN cv_r2 < 0.85 THEN 'underfitting'
        ELSE 'good_fit' END AS verdict,
    abs(cv_r2 - test_r2) > 0.05 AS recheck_split,
    cv_r2 >= 0.8 AND train_r2 - cv_r2 <= 0.1 AS passed
FROM ($score_comparison)
WHERE metric = 'r2' AND train_score + cv_score + test_score IS NOT NULL
