SELECT minute, count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms, count(*) FILTER (fee <> 0) AS paid
FROM (SELECT DISTINCT payload, minute, is_success, fee, cost_ms FROM topups) GROUP BY minute
