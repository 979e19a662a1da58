SELECT reason, still_counted, count(*) AS messages FROM message_faults GROUP BY ALL
