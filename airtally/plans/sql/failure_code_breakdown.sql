SELECT province, business_result, count(*) AS failures, coalesce(sum(amount), 0)::DOUBLE AS lost_money,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
    rank() OVER (PARTITION BY province ORDER BY count(*) DESC)::INTEGER AS place
FROM topups WHERE NOT is_success GROUP BY province, business_result
