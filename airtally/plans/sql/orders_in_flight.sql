WITH flights AS (SELECT province, hour, start_ms, end_ms FROM timed_topups WHERE end_ms > start_ms)
SELECT province, hour, count(*) AS started, max(level) AS peak,
    first(start_ms ORDER BY level DESC, start_ms) AS peak_at_ms
FROM (
    SELECT *, (
        SELECT count(*) FROM flights o
        WHERE o.province = f.province AND o.start_ms <= f.start_ms AND o.end_ms > f.start_ms) AS level
    FROM flights f)
GROUP BY province, hour
