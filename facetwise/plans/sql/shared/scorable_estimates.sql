SELECT study_id, model_name, phase, fold, estimate AS predicted_price, price
FROM trial_estimates JOIN stone_features USING (stone_id)
WHERE isfinite(estimate) AND price > 0
