WITH subject AS (
    FROM ($upload_features) SEMI JOIN (FROM ($upload_admission) WHERE verdict = 'admitted') USING (upload_id)
)
SELECT upload_id, line_no, line_text, predicted_price
FROM ($model_prices) JOIN upload_lines USING (upload_id, line_no)
