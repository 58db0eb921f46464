WITH checked AS ($present_features),
rules(rule) AS (
    SELECT 'null_' || unnest($field_names || ['volume', 'price'])
    UNION SELECT 'range_' || name FROM ($ranges)
    UNION SELECT 'scale_' || grade FROM ($scales)
    UNION SELECT unnest([
        'positive_volume', 'positive_price', 'volume_product', 'depth_geometry', 'z_is_carat', 'y_is_depth',
        'unique_rows'
    ])
)
SELECT rule, count(stone_id) AS n_failed, min(stone_id) AS first_stone_id, count(stone_id) = 0 AS passed
FROM rules LEFT JOIN ($violations) USING (rule)
GROUP BY rule
