SELECT
    stone_id, base_value, parts[1] AS from_carat, parts[2] AS from_depth_pct, parts[3] AS from_table_pct,
    parts[4] AS from_volume, parts[5] AS from_cut, parts[6] AS from_color, parts[7] AS from_clarity,
    exp(base_value + list_sum(parts)) AS predicted_price
FROM ($stone_contributions)
WHERE input_no = 0
