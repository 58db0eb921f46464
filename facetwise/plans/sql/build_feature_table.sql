WITH stones AS (
    SELECT min(row_id) AS row_id, carat, cut, color, clarity, depth_pct, table_pct, x, y, z, volume, price
    FROM ($raw_stones)
    WHERE has_fields AND abs(price) < 1e18 AND NOT swapped AND NOT contradicting
    GROUP BY ALL
),
checked AS MATERIALIZED (SELECT row_id AS stone_id, $stored_features FROM stones)
SELECT stone_id AS row_id, * EXCLUDE (stone_id), NOT EXISTS ($violations) AS published
FROM checked
