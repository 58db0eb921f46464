WITH numbers AS MATERIALIZED (
    SELECT 'residual' AS column_name, predicted_price - price AS value, 60 AS bins FROM ($priced_stones)
)
SELECT * EXCLUDE (column_name) FROM ($histograms)
