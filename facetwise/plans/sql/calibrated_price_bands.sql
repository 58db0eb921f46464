WITH stones AS (
    SELECT
        stone_id, price, predicted_price, price / predicted_price AS ratio, stone_id % 5 = 0 AS is_test,
        CASE WHEN carat > 2.5 THEN 'large' WHEN cut = 'Fair' THEN 'fair_cut'
            WHEN clarity IN ('I1', 'SI2') THEN 'low_clarity' ELSE 'other' END AS segment
    FROM ($priced_stones)
),
factors AS (
    SELECT segment AS basis, quantile_cont(ratio, 0.1) AS low, quantile_cont(ratio, 0.9) AS high, count(*) AS n
    FROM stones WHERE NOT is_test GROUP BY ROLLUP (segment) HAVING n > 0
)
SELECT
    stone_id, segment, price, predicted_price,
    predicted_price * low AS low_price, predicted_price * high AS high_price, n AS n_calibration
FROM stones JOIN factors ON basis IS NULL OR basis = segment AND n >= 20
WHERE is_test
QUALIFY row_number() OVER (PARTITION BY stone_id ORDER BY basis NULLS LAST) = 1
