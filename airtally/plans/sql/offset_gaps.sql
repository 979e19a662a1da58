SELECT topic, partition_no, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing, lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM topup_messages WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset) QUALIFY missing > 0
