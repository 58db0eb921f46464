SELECT
    input_name, avg(abs(part)) AS mean_abs, min(part) AS min_contribution, max(part) AS max_contribution,
    row_number() OVER (ORDER BY mean_abs DESC, input_no)::INT AS place
FROM ($stone_contributions)
GROUP BY input_name, input_no
