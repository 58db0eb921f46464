SELECT name, low::DOUBLE AS low, high::DOUBLE AS high, place
FROM (
    VALUES ('carat', 0.2, 5.01, 1), ('depth_pct', 43, 79, 2), ('table_pct', 43, 95, 3),
        ('x', 0, 10.74, 4), ('y', 0, 58.9, 5), ('z', 0, 31.8, 6)
) AS measures(name, low, high, place)
