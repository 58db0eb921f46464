SELECT
    make_timestamp(epoch_us(listed_at))::DATE AS listed_on,
    count(*) AS n_rows,
    count(price) FILTER (has_fields) AS n_complete,
    count(price) FILTER (has_fields AND swapped) AS n_swapped,
    count(price) FILTER (has_fields AND NOT swapped AND contradicting) AS n_contradicting,
    (n_complete - n_swapped - n_contradicting) / n_rows AS usable_share
FROM ($raw_stones)
WHERE listed_at IS NOT NULL
GROUP BY listed_on
