SELECT
    ['0-0.5', '0.5-1', '1-1.5', '1.5-2', '2-2.5', '2.5+'][least(ceil(2 * carat), 6)::INT] AS carat, cut, color, clarity,
    100 * abs(predicted_price - price) / price AS error, avg(error) OVER () AS overall
FROM ($priced_stones)
