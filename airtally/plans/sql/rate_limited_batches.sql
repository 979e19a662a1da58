SELECT batch_no, topic, partition_no, lowest + 300 * batch_no AS from_offset,
    least(from_offset + 300, highest + 1) AS until_offset, count(*) AS messages
FROM (
    SELECT topic, partition_no, min(msg_offset) OVER part AS lowest, max(msg_offset) OVER part AS highest,
        (msg_offset - lowest) // 300 AS batch_no
    FROM topup_messages WINDOW part AS (PARTITION BY topic, partition_no))
GROUP BY batch_no, topic, partition_no, lowest, highest
