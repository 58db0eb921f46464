-- The rows of `written` (name, text, ...), each with what its text means.
SELECT
    parsed.*,
    coalesce(text IN $missing_tokens, true) AS missing,
    scales.grade_rank,
    number NOT BETWEEN low AND high AS out_of_range,
    coalesce(grade_rank IS NOT NULL OR (number BETWEEN low AND high AND number > 0), false) AS valid
FROM (SELECT *, $number_in_text AS number FROM written) AS parsed
LEFT JOIN ($ranges) AS ranges USING (name)
LEFT JOIN ($scales) AS scales ON scales.grade = parsed.name AND scales.label = parsed.text
