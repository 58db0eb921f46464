WITH subject AS ($request_forms),
requests AS (SELECT DISTINCT * FROM quote_requests),
owned AS (
    SELECT * FROM (SELECT DISTINCT * FROM quote_decisions) JOIN requests USING (session_id)
    WHERE submitted_at <= decided_at
    QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY submitted_at DESC, request_id DESC) = 1
),
last_word AS (
    SELECT request_id, decision_id, if(choice = 'confirm', 'ready', 'declined') AS outcome
    FROM owned
    WHERE choice = 'decline' OR (
        choice = 'confirm' AND list_sort([[entry.field_name, entry.field_text] FOR entry IN shown]) = list_sort([
            ['carat', carat], ['cut', cut], ['color', color], ['clarity', clarity], ['depth_pct', depth_pct],
            ['table_pct', table_pct], ['x', x], ['y', y], ['z', z]
        ])
    )
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY decided_at DESC, decision_id DESC) = 1
)
SELECT
    request_id, session_id,
    CASE WHEN NOT accepted THEN 'rejected' WHEN len(notes) = 0 THEN 'ready'
        ELSE coalesce(outcome, 'awaiting') END AS state,
    if(accepted AND len(notes) > 0, decision_id, NULL) AS decision_id,
    if(state = 'ready', predicted_price, NULL) AS predicted_price
FROM ($model_prices) JOIN requests USING (request_id) LEFT JOIN last_word USING (request_id)
