-- Each sound stone's price at each row of `grid` (input_name, point_no, grid_value).
WITH subject AS ($sound_stones),
reached AS MATERIALIZED (
    SELECT stone_id, leaves.* EXCLUDE (covers), ($agreement) AS agreement
    FROM ($filled_inputs) JOIN ($leaf_boxes) AS leaves ON bit_count($agreement) >= 6
),
stretches AS (
    SELECT
        stone_id, input_name, [l0, l1, l2, l3, l4, l5, l6][place] AS low, [h0, h1, h2, h3, h4, h5, h6][place] AS high,
        sum(leaf_value) AS worth
    FROM reached
    JOIN (SELECT DISTINCT input_name, list_position($input_names, input_name) AS place FROM grid)
        ON agreement | (1 << (place - 1)) = 127
    GROUP BY ALL
)
SELECT stone_id, input_name, point_no, grid_value, exp(sum(worth)) AS predicted_price
FROM stretches JOIN grid USING (input_name)
WHERE grid_value > low AND grid_value <= high
GROUP BY ALL
