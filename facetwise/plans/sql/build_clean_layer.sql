WITH kept AS (
    SELECT min(stone_id) AS stone_id
    FROM ($present_features)
    WHERE NOT coalesce(z = carat OR y = depth_pct, false)
    GROUP BY carat, cut, color, clarity, depth_pct, table_pct, price, x, y, z
)
SELECT stone_id, carat, cut, color, clarity, depth_pct, table_pct, price, x, y, z
FROM stone_features SEMI JOIN kept USING (stone_id)
