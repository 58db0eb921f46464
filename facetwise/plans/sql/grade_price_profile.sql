SELECT
    grade, label, grade_rank,
    count(*) AS n_rows,
    avg(price) AS mean_price,
    avg(carat) AS mean_carat,
    avg(price / carat) AS mean_price_per_carat,
    if(min(carat) < max(carat), regr_slope(price, carat), NULL) AS slope,
    if(min(carat) < max(carat), regr_intercept(price, carat), NULL) AS intercept
FROM ($sound_labels) JOIN ($scales) USING (grade, label)
GROUP BY grade, label, grade_rank
