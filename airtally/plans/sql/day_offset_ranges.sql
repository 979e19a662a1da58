SELECT *, (
    SELECT count(*) FROM topup_messages m
    WHERE m.topic = r.topic AND m.partition_no = r.partition_no
        AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset) AS messages_in_range
FROM (
    SELECT day, topic, partition_no, count(*) AS total, min(msg_offset) AS from_offset,
        max(msg_offset) + 1 AS until_offset
    FROM topups GROUP BY ALL) r
