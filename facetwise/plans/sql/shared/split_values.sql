SELECT
    split_id, side, row_key,
    if(isfinite(carat), carat::DOUBLE, NULL) AS carat,
    if(isfinite(depth_pct), depth_pct::DOUBLE, NULL) AS depth_pct,
    if(isfinite(table_pct), table_pct::DOUBLE, NULL) AS table_pct,
    if(isfinite(volume), volume::DOUBLE, NULL) AS volume,
    if(cut IN $missing_tokens, NULL, cut) AS cut,
    if(color IN $missing_tokens, NULL, color) AS color,
    if(clarity IN $missing_tokens, NULL, clarity) AS clarity,
    price::DOUBLE AS price
FROM split_rows
