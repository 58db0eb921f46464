WITH samples AS (
    SELECT {'split_id': split_id, 'column_name': name} AS series, side, value
    FROM ($split_values) UNPIVOT INCLUDE NULLS (value FOR name IN (carat, depth_pct, table_pct, volume, price))
)
SELECT series.*, n_train, n_test, ks, coalesce(ks < if(series.column_name = 'price', 0.15, 0.2), false) AS passed
FROM ($ks_distances)
