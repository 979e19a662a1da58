WITH pauses AS (
    SELECT *, start_ms - lag(start_ms) OVER (PARTITION BY subscriber_no ORDER BY start_ms) AS pause_ms
    FROM timed_topups WHERE subscriber_no IS NOT NULL
)
SELECT subscriber_no, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms, count(*) AS total,
    count(*) FILTER (is_success) AS success, sum(fee)::DOUBLE AS money
FROM (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY subscriber_no ORDER BY start_ms) AS session_no
    FROM pauses)
GROUP BY subscriber_no, session_no
