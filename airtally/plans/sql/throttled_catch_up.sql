WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS place FROM messages
)
SELECT (place - 1) // (SELECT greatest(300, (max(place) + 9) // 10) FROM placed) AS batch_no, topic, partition_no,
    count(*) AS messages, count(*) FILTER (is_order) AS total,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS until_offset
FROM placed GROUP BY 1, 2, 3
