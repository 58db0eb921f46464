WITH leakage AS MATERIALIZED ($split_leakage),
unseen AS MATERIALIZED ($unseen_grades),
distances AS MATERIALIZED ($numeric_drift),
scores(split_id, check_name, found) AS (
    SELECT split_id, 'size_ratio', n_test / nullif(n_train, 0) FROM leakage
    UNION ALL SELECT split_id, 'shared_rows', shared_share FROM leakage
    UNION ALL SELECT split_id, 'new_grades', count(label) FROM leakage LEFT JOIN unseen USING (split_id) GROUP BY ALL
    UNION ALL SELECT split_id, 'new_spellings',
        count(train_label) FROM leakage LEFT JOIN unseen USING (split_id) GROUP BY ALL
    UNION ALL SELECT split_id, if(column_name = 'price', 'label_drift', 'feature_drift'), ks FROM distances
    UNION ALL SELECT split_id, 'feature_drift', cramers_v FROM ($grade_drift)
    UNION ALL SELECT split_id, 'power_shift', shift FROM ($predictive_power)
)
SELECT
    split_id, check_name, max(found) FILTER (n_train > 0 AND n_test > 0) AS score,
    coalesce(CASE check_name
        WHEN 'size_ratio' THEN score > 0.1
        WHEN 'feature_drift' THEN score < 0.2
        WHEN 'label_drift' THEN score < 0.15
        WHEN 'power_shift' THEN score < 0.2
        ELSE score = 0
    END, false) AS passed
FROM scores JOIN leakage USING (split_id)
GROUP BY split_id, check_name
