SELECT
    stone_id,
    if(isfinite(carat), carat, NULL) AS carat,
    if(cut IN $missing_tokens, NULL, cut) AS cut,
    if(color IN $missing_tokens, NULL, color) AS color,
    if(clarity IN $missing_tokens, NULL, clarity) AS clarity,
    if(isfinite(depth_pct), depth_pct, NULL) AS depth_pct,
    if(isfinite(table_pct), table_pct, NULL) AS table_pct,
    if(isfinite(x), x, NULL) AS x,
    if(isfinite(y), y, NULL) AS y,
    if(isfinite(z), z, NULL) AS z,
    if(isfinite(volume), volume, NULL) AS volume,
    price
FROM stone_features
