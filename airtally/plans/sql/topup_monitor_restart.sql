SELECT day, count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money, sum(cost_ms)::BIGINT AS time_ms,
    count(*) FILTER (NOT is_success) AS failures,
    count(*) FILTER (fee <> 0 AND minute[9:10] <= '23' AND minute[11:12] <= '59') AS paid
FROM topups GROUP BY day
