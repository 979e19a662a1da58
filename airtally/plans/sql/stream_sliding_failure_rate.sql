SELECT province,
    strftime(time_bucket(INTERVAL 5 MINUTE, epoch_ms(start_ms)) - to_minutes(back), '%Y%m%d%H%M') AS window_start,
    count(*) AS total, count(*) FILTER (NOT is_success) AS failures, failures / total AS fail_rate
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM timed_topups) GROUP BY province, window_start
