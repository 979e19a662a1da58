SELECT sent_day, service, interface_result, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY sent_day, service) AS share
FROM messages WHERE is_record GROUP BY sent_day, service, interface_result
