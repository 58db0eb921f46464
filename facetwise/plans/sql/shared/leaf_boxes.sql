-- Each leaf with, per input, the bounds that lead to it and the share of rows that passed them.
WITH RECURSIVE walk(node_id, lows, highs, covers) AS (
    SELECT node_id, repeat(['-inf'::DOUBLE], 7), repeat(['inf'::DOUBLE], 7), repeat([1::DOUBLE], 7)
    FROM model_nodes
    WHERE node_id = root_id
    UNION ALL
    SELECT
        child.node_id,
        list_transform(lows, lambda low, i:
            if(i = parent.input_no + 1 AND child.node_id = parent.right_id, greatest(low, parent.threshold), low)),
        list_transform(highs, lambda high, i:
            if(i = parent.input_no + 1 AND child.node_id = parent.left_id, least(high, parent.threshold), high)),
        list_transform(covers, lambda cover, i:
            if(i = parent.input_no + 1, cover * child.n_rows / parent.n_rows, cover))
    FROM walk
    JOIN model_nodes AS parent USING (node_id)
    JOIN model_nodes AS child ON child.node_id IN (parent.left_id, parent.right_id)
    WHERE NOT parent.is_leaf
)
SELECT
    node_id, leaf_value, covers,
    lows[1] AS l0, lows[2] AS l1, lows[3] AS l2, lows[4] AS l3, lows[5] AS l4, lows[6] AS l5, lows[7] AS l6,
    highs[1] AS h0, highs[2] AS h1, highs[3] AS h2, highs[4] AS h3, highs[5] AS h4, highs[6] AS h5, highs[7] AS h6
FROM walk JOIN model_nodes USING (node_id)
WHERE is_leaf
