SELECT province, row_number() OVER (PARTITION BY province ORDER BY min(place)) AS streak_no, count(*) AS failures,
    min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms, last(next_ms ORDER BY place) AS recovered_ms
FROM (
    SELECT province, is_success, start_ms, row_number() OVER in_time AS place, lead(start_ms) OVER in_time AS next_ms,
        place - row_number() OVER (PARTITION BY province, is_success ORDER BY start_ms, arrival) AS island
    FROM timed_topups WINDOW in_time AS (PARTITION BY province ORDER BY start_ms, arrival))
WHERE NOT is_success GROUP BY province, island HAVING count(*) >= 5
