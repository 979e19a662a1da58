SELECT topic, sent_day, count(*) AS messages, count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_notification) AS notifications, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (is_order) AS total, count(*) FILTER (is_order AND is_success) AS success,
    count(*) FILTER (is_order AND is_success AND amount <> 0) AS paid
FROM messages GROUP BY topic, sent_day
