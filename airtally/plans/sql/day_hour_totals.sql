SELECT day, hour, count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms, count(*) FILTER (fee <> 0) AS paid
FROM topups GROUP BY day, hour
