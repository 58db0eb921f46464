avg(abs(predicted_price - price)) AS mae,
sqrt(avg(pow(predicted_price - price, 2))) AS rmse,
avg(100 * abs(predicted_price - price) / price) AS mape_pct,
if(min(price) < max(price), 1 - avg(pow(predicted_price - price, 2)) / var_pop(price), NULL) AS r2
