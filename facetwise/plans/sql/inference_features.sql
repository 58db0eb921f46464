SELECT * EXCLUDE (price)
FROM (SELECT row_id, $stored_features FROM (SELECT * REPLACE (0 AS price) FROM ($raw_stones)))
