SELECT split_id, grade, label, count(label) FILTER (side = 'train') AS a, count(label) FILTER (side = 'test') AS b
FROM ($split_values) UNPIVOT INCLUDE NULLS (label FOR grade IN (cut, color, clarity))
GROUP BY ALL
