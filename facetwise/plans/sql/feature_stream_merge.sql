WITH stones AS (
    SELECT
        min(row_id) AS row_id, carat, cut, color, clarity, depth_pct, table_pct, x, y, z, volume, price,
        count(*) AS n_copies, max(listed_at) AS last_listed_at
    FROM ($raw_stones)
    WHERE has_fields AND price >= 1 AND price < 1e18 AND NOT swapped AND NOT contradicting
    GROUP BY ALL
)
SELECT row_id, $stored_features, n_copies, last_listed_at
FROM stones
