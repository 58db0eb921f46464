WITH subject AS (FROM ($request_forms) WHERE accepted)
SELECT
    request_id, input_name,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(part) DESC, input_no)::INT AS place,
    exp(part) AS multiplier, if(part > 0, 'increases price', 'decreases price') AS effect,
    exp(base_value) AS baseline_price
FROM ($shapley_values)
