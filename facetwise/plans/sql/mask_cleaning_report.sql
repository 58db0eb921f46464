SELECT
    column_name,
    first(mask ORDER BY n_cells DESC, mask) AS top_mask,
    max(n_cells) AS top_count,
    CASE
        WHEN top_mask = 'NaN' THEN 'missing'
        WHEN regexp_full_match(top_mask, '[D.-]+') THEN if(contains(top_mask, '.'), 'continuous', 'discrete')
        WHEN regexp_full_match(top_mask, '[L\p{Ll}]+') THEN 'alphabetic'
        WHEN contains(top_mask, 'L') AND contains(top_mask, 'D') THEN 'alphanumeric'
        ELSE 'unknown'
    END AS kind,
    count(*) FILTER (mask != 'NaN' AND share < 0.05) AS n_atypical_masks,
    coalesce(sum(n_cells) FILTER (mask != 'NaN' AND share < 0.05), 0)::BIGINT AS n_atypical_cells,
    coalesce(sum(n_cells) FILTER (mask = 'NaN'), 0)::BIGINT AS n_missing,
    100 * n_missing / sum(n_cells) AS missing_pct
FROM ($mask_frequencies)
GROUP BY column_name
