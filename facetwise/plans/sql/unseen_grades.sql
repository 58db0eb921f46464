WITH labels AS (
    SELECT *, lower(regexp_replace(label, '[^A-Za-z0-9]', '', 'g')) AS base FROM ($split_labels)
),
spellings AS (
    SELECT *, min(label) FILTER (a > 0 AND base != '') OVER (PARTITION BY split_id, grade, base) AS train_label
        FROM labels
)
SELECT split_id, grade, label, b AS n_rows, b / n_test AS test_share, train_label IS NOT NULL AS is_variant, train_label
FROM spellings
JOIN (SELECT split_id, count(*) AS n_test FROM split_rows WHERE side = 'test' GROUP BY split_id) USING (split_id)
WHERE a = 0 AND b > 0
