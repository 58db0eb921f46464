WITH subject AS ($raw_stones)
SELECT stones_raw.*, predicted_price
FROM stones_raw JOIN ($model_prices) USING (row_id)
