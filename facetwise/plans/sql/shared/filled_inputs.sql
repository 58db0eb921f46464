-- The rows of `subject` with their seven inputs i0 to i6. A label off its scale has the rank -1.
SELECT
    subject.*,
    coalesce(carat, fills[1]) AS i0,
    coalesce(depth_pct, fills[2]) AS i1,
    coalesce(table_pct, fills[3]) AS i2,
    coalesce(volume, fills[4]) AS i3,
    if(cut IS NULL, fills[5], coalesce(cuts.grade_rank, -1)) AS i4,
    if(color IS NULL, fills[6], coalesce(colors.grade_rank, -1)) AS i5,
    if(clarity IS NULL, fills[7], coalesce(clarities.grade_rank, -1)) AS i6
FROM (SELECT *, (SELECT list(fill_value ORDER BY input_no) FROM model_inputs) AS fills FROM subject) AS subject
LEFT JOIN ($scales) AS cuts ON cuts.grade = 'cut' AND cuts.label = cut
LEFT JOIN ($scales) AS colors ON colors.grade = 'color' AND colors.label = color
LEFT JOIN ($scales) AS clarities ON clarities.grade = 'clarity' AND clarities.label = clarity
