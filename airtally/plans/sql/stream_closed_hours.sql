SELECT hour, province, count(*) FILTER (NOT late) AS total, count(*) FILTER (NOT late AND NOT is_success) AS failures,
    coalesce(sum(fee) FILTER (NOT late), 0)::DOUBLE AS money, count(*) FILTER (late) AS late_total,
    coalesce(sum(fee) FILTER (late), 0)::DOUBLE AS late_money
FROM (SELECT *, sent_ms >= epoch_ms(strptime(hour, '%Y%m%d%H') + INTERVAL 70 MINUTE) AS late FROM timed_topups)
GROUP BY hour, province
