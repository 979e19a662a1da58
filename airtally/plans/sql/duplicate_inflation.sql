SELECT day, count(*) AS total, sum(fee)::DOUBLE AS money, count(DISTINCT request_id) AS requests,
    sum(fee) FILTER (copy_no = 1)::DOUBLE AS request_money, count(*) - count(DISTINCT payload) AS resent,
    count(DISTINCT payload) - count(DISTINCT request_id) AS revised
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrival) AS copy_no FROM topups) GROUP BY day
