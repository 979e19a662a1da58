SELECT minute, CASE WHEN minute[9:10] <= '23' AND minute[11:12] <= '59' THEN minute[1:10] END AS hour,
    count(*) FILTER (fee <> 0) AS paid, sum(fee)::DOUBLE AS money
FROM topups GROUP BY minute
