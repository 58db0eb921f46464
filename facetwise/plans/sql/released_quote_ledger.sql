WITH released AS (
    SELECT DISTINCT request_id, coalesce(decided_at, submitted_at) AS released_at, forms.notes, predicted_price
    FROM ($quote_stream_confirmation)
    JOIN (SELECT request_id, notes FROM ($request_forms)) AS forms USING (request_id)
    JOIN quote_requests USING (request_id)
    LEFT JOIN quote_decisions USING (decision_id)
    WHERE state = 'ready'
)
SELECT
    request_id, released_at, notes, run_id, coalesce(error, 7.4) AS mape_pct, predicted_price,
    predicted_price * (1 - mape_pct / 100) AS low_price, predicted_price * (1 + mape_pct / 100) AS high_price
FROM released LEFT JOIN ($run_errors) ON model_name = 'hist_boosting-v1' AND finished_at <= released_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at DESC, run_id DESC) = 1
