WITH subject AS ($sound_stones),
inputs AS MATERIALIZED ($filled_inputs),
scaling AS (
    SELECT if(min(COLUMNS('i[0-3]')) < max(COLUMNS('i[0-3]')), stddev_pop(COLUMNS('i[0-3]')), 1)
    FROM inputs WHERE side = 'train'
),
distances AS (
    SELECT asked.stone_id, asked.price, known.stone_id AS neighbour, ln(known.price) AS log_price, sqrt(
        pow((asked.i0 - known.i0) / scaling.i0, 2) + pow((asked.i1 - known.i1) / scaling.i1, 2)
        + pow((asked.i2 - known.i2) / scaling.i2, 2) + pow((asked.i3 - known.i3) / scaling.i3, 2)
        + pow(asked.i4 - known.i4, 2) + pow(asked.i5 - known.i5, 2) + pow(asked.i6 - known.i6, 2)
    ) AS distance
    FROM inputs AS asked JOIN inputs AS known ON asked.side = 'test' AND known.side = 'train' JOIN scaling ON true
),
nearest AS (
    FROM distances QUALIFY row_number() OVER (PARTITION BY stone_id ORDER BY distance, neighbour) <= 10
)
SELECT stone_id, price, exp(avg(log_price)) AS predicted_price, max(distance) AS farthest_distance
FROM nearest
GROUP BY stone_id, price
