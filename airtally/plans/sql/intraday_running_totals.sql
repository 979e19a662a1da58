WITH clock AS (
    SELECT day, day || printf('%02d%02d', n // 60, n % 60) AS minute
    FROM (SELECT day, unnest(range(1440)) AS n FROM (SELECT DISTINCT day FROM timed_topups))
)
SELECT minute, count(request_id) AS total, coalesce(sum(fee), 0)::DOUBLE AS money,
    sum(count(request_id)) OVER so_far::BIGINT AS running_total,
    sum(coalesce(sum(fee), 0)) OVER so_far::DOUBLE AS running_money
FROM clock LEFT JOIN timed_topups USING (day, minute)
GROUP BY day, minute WINDOW so_far AS (PARTITION BY day ORDER BY minute)
