SELECT request_id, lag(request_id) OVER charges AS previous_request_id, subscriber_no, fee::DOUBLE AS fee,
    start_ms - lag(start_ms) OVER charges AS gap_ms
FROM first_attempts WHERE fee > 0
WINDOW charges AS (PARTITION BY subscriber_no, first_attempts.fee ORDER BY start_ms, request_id)
QUALIFY gap_ms <= 60000
