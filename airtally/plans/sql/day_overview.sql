WITH days AS (
    SELECT day, CASE WHEN day NOT LIKE '0000%' THEN try_strptime(day, '%Y%m%d')::DATE END AS date,
        count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms, count(*) FILTER (fee <> 0) AS paid
    FROM topups GROUP BY day
)
SELECT d.day, d.total, d.success, d.money, d.time_ms, d.paid,
    round((d.success / d.total * 100)::VARCHAR::DECIMAL(38, 30), 1)::DOUBLE AS success_pct,
    d.time_ms / nullif(d.success, 0) AS mean_cost_ms, d.money / nullif(d.paid, 0) AS mean_fee,
    d.total - p.total AS total_change
FROM days d LEFT JOIN days p ON p.date = d.date - 1
