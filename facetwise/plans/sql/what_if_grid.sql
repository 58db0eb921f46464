WITH usual AS (
    SELECT grade, first(label ORDER BY n DESC, label) AS label
    FROM (SELECT grade, label, count(*) AS n FROM ($sound_labels) GROUP BY ALL)
    GROUP BY grade
),
subject AS (
    SELECT
        *, x * y * z AS volume, (SELECT label FROM usual WHERE grade = 'cut') AS cut,
        (SELECT label FROM usual WHERE grade = 'color') AS color,
        unnest(['I1', 'SI2', 'SI1', 'VS2', 'VS1', 'VVS2', 'VVS1', 'IF']) AS clarity
    FROM ($size_bands)
)
SELECT
    bin_no, carat, p[1] AS price_i1, p[2] AS price_si2, p[3] AS price_si1, p[4] AS price_vs2, p[5] AS price_vs1,
    p[6] AS price_vvs2, p[7] AS price_vvs1, p[8] AS price_if, p[8] - p[1] AS gap, 100 * (p[8] / p[1] - 1) AS gap_pct
FROM (SELECT bin_no, carat, list(predicted_price ORDER BY i6) AS p FROM ($model_prices) GROUP BY ALL)
