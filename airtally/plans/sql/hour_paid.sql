SELECT hour, count(*) FILTER (fee <> 0) AS paid_count, sum(fee)::DOUBLE AS money
FROM topups WHERE minute[9:10] <= '23' AND minute[11:12] <= '59' GROUP BY hour
