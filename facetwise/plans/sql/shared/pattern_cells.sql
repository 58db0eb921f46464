SELECT *, NOT missing AND CASE name
    WHEN 'carat' THEN regexp_full_match(text, '[1-9](\.[0-9]+)?')
    WHEN 'cut' THEN regexp_full_match(text, '[A-Za-z]+[ \t-\r]*[A-Za-z]*')
    WHEN 'color' THEN regexp_full_match(text, '[A-Ja-j]')
    WHEN 'clarity' THEN regexp_full_match(text, '[A-Za-z]{1,3}[0-9]?')
    WHEN 'depth_pct' THEN regexp_full_match(text, '[0-9]+\.[0-9]+')
    WHEN 'table_pct' THEN regexp_full_match(text, '[0-9]+\.[0-9]+')
    WHEN 'price' THEN regexp_full_match(text, '[1-9][0-9]*')
    ELSE regexp_full_match(text, '[0-9]{0,3}\.[0-9]+') AND regexp_matches(text, '[1-9]')
END AS well_written
FROM ($raw_cells)
