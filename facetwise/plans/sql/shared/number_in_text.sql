CASE
    WHEN regexp_full_match(text, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
        AND isfinite(TRY_CAST(text AS DOUBLE))
    THEN TRY_CAST(text AS DOUBLE)
END
