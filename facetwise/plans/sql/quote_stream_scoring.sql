WITH forms AS MATERIALIZED ($request_forms), subject AS (FROM forms WHERE accepted)
SELECT
    request_id, forms.bad_fields, predicted_price, predicted_price * 0.926 AS low_price,
    predicted_price * 1.074 AS high_price, priced.notes
FROM forms LEFT JOIN ($model_prices) AS priced USING (request_id)
