WITH strata AS (
    SELECT
        split_id, clarity || '_' || cut AS stratum, count(*) FILTER (side = 'train') AS a,
        count(*) FILTER (side = 'test') AS b,
        sum(a) OVER (PARTITION BY split_id) AS n_train, sum(b) OVER (PARTITION BY split_id) AS n_test
    FROM split_rows
    WHERE side IN ('train', 'test')
        AND cut IN (SELECT label FROM ($scales) WHERE grade = 'cut')
        AND clarity IN (SELECT label FROM ($scales) WHERE grade = 'clarity')
    GROUP BY split_id, stratum
)
SELECT
    split_id,
    row_number() OVER (PARTITION BY split_id ORDER BY abs(a * n_test - b * n_train) DESC, stratum)::INT AS place,
    stratum, a / n_train AS train_share, b / n_test AS test_share, 100 * abs(train_share - test_share) AS gap_pp
FROM strata
WHERE n_train > 0 AND n_test > 0
QUALIFY place <= 10
