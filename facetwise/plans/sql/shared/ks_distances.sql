-- The largest gap between the sides' distribution functions, per `series` of `samples`.
WITH steps AS (
    SELECT
        series,
        count(value) FILTER (side = 'train') OVER (PARTITION BY series) AS n_train,
        count(value) FILTER (side = 'test') OVER (PARTITION BY series) AS n_test,
        count(value) FILTER (side = 'train') OVER (PARTITION BY series ORDER BY value) AS train_so_far,
        count(value) FILTER (side = 'test') OVER (PARTITION BY series ORDER BY value) AS test_so_far
    FROM samples
)
SELECT series, n_train, n_test,
    max(abs(train_so_far * n_test - test_so_far * n_train)) / nullif(n_train * n_test, 0) AS ks
FROM steps
GROUP BY series, n_train, n_test
