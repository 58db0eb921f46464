WITH marked AS (
    SELECT
        split_id, side,
        bool_or(side = 'train') OVER (PARTITION BY split_id, carat, depth_pct, table_pct, volume, cut, color, clarity,
            price) AS same_row,
        bool_or(side = 'train') OVER (PARTITION BY split_id, row_key) AS same_key
    FROM ($split_values)
)
SELECT
    split_id,
    count(*) FILTER (side = 'train') AS n_train,
    count(*) FILTER (side = 'test') AS n_test,
    count(*) FILTER (side = 'test' AND same_row) AS n_shared_rows,
    count(*) FILTER (side = 'test' AND same_key) AS n_shared_keys,
    n_shared_rows / nullif(n_test, 0) AS shared_share,
    n_shared_rows + n_shared_keys > 0 AS leaks
FROM marked
GROUP BY split_id
