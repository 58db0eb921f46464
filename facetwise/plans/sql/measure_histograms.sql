WITH numbers AS (SELECT column_name, value, 30 AS bins FROM ($sound_numbers))
FROM ($histograms)
