WITH design AS (SELECT *, 0 AS fit, 10 AS bands FROM ($sound_stones))
SELECT stone_id, side, base_rate, cut_factor, color_factor, clarity_factor, predicted_price
FROM ($rate_card)
