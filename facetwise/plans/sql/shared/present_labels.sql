SELECT stone_id, grade, label
FROM ($present_features) UNPIVOT INCLUDE NULLS (label FOR grade IN (cut, color, clarity))
