WITH subject AS ($raw_stones),
numbers AS MATERIALIZED (SELECT 'price' AS column_name, predicted_price AS value, 40 AS bins FROM ($model_prices))
SELECT * EXCLUDE (column_name) FROM ($histograms)
