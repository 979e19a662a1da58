SELECT *, (
    SELECT count(*) FROM timed_topups t
    WHERE t.province <> pause.province AND t.start_ms > from_ms AND t.start_ms < until_ms) AS orders_elsewhere
FROM (
    SELECT province, lag(start_ms) OVER (PARTITION BY province ORDER BY start_ms) AS from_ms, start_ms AS until_ms,
        until_ms - from_ms AS silence_ms
    FROM timed_topups QUALIFY silence_ms >= 3600000) pause
