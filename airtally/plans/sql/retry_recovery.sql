SELECT day, province, count(*) AS failures, count(wait_ms) AS recovered, avg(wait_ms) AS mean_wait_ms
FROM (
    SELECT day, province, (
        SELECT min(s.start_ms) FROM first_attempts s
        WHERE s.is_success AND s.subscriber_no = f.subscriber_no
            AND s.start_ms > f.start_ms AND s.start_ms <= f.start_ms + 1800000) - start_ms AS wait_ms
    FROM first_attempts f WHERE NOT is_success)
GROUP BY day, province
