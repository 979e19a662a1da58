WITH counted AS (
    SELECT day, count(*) AS total, count(*) FILTER (is_success) AS success, sum(fee) AS money, sum(cost_ms) AS time_ms
    FROM topups GROUP BY day),
differences AS (
    SELECT day,
        coalesce(stored_days.total, 0) - coalesce(counted.total, 0) AS total,
        coalesce(stored_days.success, 0) - coalesce(counted.success, 0) AS success,
        (coalesce(stored_days.money, 0) - coalesce(counted.money, 0))::DOUBLE AS money,
        (coalesce(stored_days.time_ms, 0) - coalesce(counted.time_ms, 0))::BIGINT AS time_ms
    FROM stored_days FULL JOIN counted USING (day))
SELECT * FROM differences WHERE total <> 0 OR success <> 0 OR money <> 0 OR time_ms <> 0
