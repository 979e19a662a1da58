SELECT grain, period, province, count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms, count(*) FILTER (fee <> 0) AS paid
FROM (
    SELECT *, unnest(['minute', 'hour', 'day', 'all']) AS grain, unnest([minute, hour, day, NULL]) AS period
    FROM topups)
GROUP BY GROUPING SETS ((grain, period, province), (grain, period))
