-- The rows of `subject` with the stored model's price.
WITH inputs AS MATERIALIZED ($filled_inputs),
different AS MATERIALIZED (SELECT row_number() OVER () AS input_id,
    * FROM (SELECT DISTINCT COLUMNS('^i[0-6]') FROM inputs)),
leaves AS MATERIALIZED (SELECT * EXCLUDE (covers) FROM ($leaf_boxes)),
prices AS MATERIALIZED (
    SELECT input_id, exp(sum(leaf_value ORDER BY node_id) FILTER (($agreement) = 127)) AS predicted_price
    FROM different JOIN leaves ON true
    GROUP BY input_id
)
FROM inputs JOIN different USING (i0, i1, i2, i3, i4, i5, i6) JOIN prices USING (input_id)
