SELECT 'day_totals' AS indicator, day AS period, 'ALL' AS province,
    count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms,
    NULL::BIGINT AS failures, NULL::DOUBLE AS success_pct, NULL::BIGINT AS paid
FROM topups GROUP BY day
UNION ALL BY NAME
SELECT 'hour_province_failures' AS indicator, hour AS period, province, count(*) FILTER (NOT is_success) AS failures
FROM topups GROUP BY hour, province
UNION ALL BY NAME
SELECT 'province_success_rate' AS indicator, 'ALL' AS period, province,
    round((count(*) FILTER (is_success) / count(*) * 100)::VARCHAR::DECIMAL(38, 30), 1)::DOUBLE AS success_pct
FROM topups GROUP BY province
UNION ALL BY NAME
SELECT 'hour_paid' AS indicator, hour AS period, 'ALL' AS province, count(*) FILTER (fee <> 0) AS paid,
    sum(fee)::DOUBLE AS money
FROM topups WHERE minute[9:10] <= '23' AND minute[11:12] <= '59' GROUP BY hour
