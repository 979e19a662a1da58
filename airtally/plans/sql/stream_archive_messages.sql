SELECT sent_day, topic, partition_no, count(*) AS messages, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM messages GROUP BY ALL
