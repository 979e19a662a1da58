SELECT batch_no, hour, province, count(*) FILTER (NOT is_success) AS failures,
    sum(failures) OVER (PARTITION BY hour, province ORDER BY batch_no)::BIGINT AS running_failures
FROM (SELECT *, (msg_offset - min(msg_offset) OVER (PARTITION BY topic, partition_no)) // 300 AS batch_no FROM messages)
WHERE is_order GROUP BY batch_no, hour, province
