WITH priced AS MATERIALIZED (SELECT *, median(carat) OVER () AS usual_carat FROM ($priced_stones)),
cases(case_name, stone_id) AS (
    SELECT 'typical', first(stone_id ORDER BY abs(carat - usual_carat), stone_id) FROM priced
    UNION ALL SELECT 'dearest', first(stone_id ORDER BY price DESC, stone_id) FROM priced
    UNION ALL SELECT 'underestimated', first(stone_id ORDER BY price - predicted_price DESC, stone_id) FROM priced
    UNION ALL SELECT 'overestimated', first(stone_id ORDER BY price - predicted_price, stone_id) FROM priced
),
subject AS (SELECT case_name AS id, * FROM cases JOIN ($sound_stones) USING (stone_id))
SELECT
    case_name, input_name, stone_id, price, exp(base_value + list_sum(parts)) AS predicted_price,
    exp(base_value) AS baseline_price, exp(part) AS multiplier,
    row_number() OVER (PARTITION BY case_name ORDER BY abs(part) DESC, input_no)::INT AS place
FROM ($shapley_values)
