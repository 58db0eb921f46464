WITH subject AS (SELECT stone_id AS id, * FROM ($sound_stones))
FROM ($shapley_values)
