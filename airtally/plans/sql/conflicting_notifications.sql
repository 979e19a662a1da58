SELECT request_id, count(*) AS notifications, count(*) FILTER (is_success) AS successes,
    min(fee)::DOUBLE AS min_fee, max(fee)::DOUBLE AS max_fee,
    first(business_result ORDER BY arrival) AS first_result, last(business_result ORDER BY arrival) AS last_result
FROM topups GROUP BY request_id HAVING count(DISTINCT is_success) > 1 OR count(DISTINCT fee) > 1
