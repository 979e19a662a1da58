WITH hours AS (
    SELECT province, hour, strftime(epoch_ms(min(start_ms)) + INTERVAL 168 HOUR, '%Y%m%d%H') AS week_later,
        count(*) AS total, sum(fee)::DOUBLE AS money
    FROM timed_topups GROUP BY province, hour
)
SELECT coalesce(h.province, p.province) AS province, coalesce(h.hour, p.week_later) AS hour,
    coalesce(h.total, 0) AS total, coalesce(h.money, 0) AS money,
    coalesce(p.total, 0) AS prior_total, coalesce(p.money, 0) AS prior_money,
    coalesce(h.total, 0) / p.total AS total_ratio
FROM hours h FULL JOIN hours p ON h.province = p.province AND h.hour = p.week_later
WHERE left(coalesce(h.hour, p.week_later), -2) IN (SELECT day FROM timed_topups)
