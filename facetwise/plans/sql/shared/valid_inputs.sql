max(number) FILTER (name = 'carat' AND valid) AS carat,
max(number) FILTER (name = 'depth_pct' AND valid) AS depth_pct,
max(number) FILTER (name = 'table_pct' AND valid) AS table_pct,
max(number) FILTER (name = 'x' AND valid) * max(number) FILTER (name = 'y' AND valid)
    * max(number) FILTER (name = 'z' AND valid) AS volume,
max(text) FILTER (name = 'cut' AND valid) AS cut,
max(text) FILTER (name = 'color' AND valid) AS color,
max(text) FILTER (name = 'clarity' AND valid) AS clarity
