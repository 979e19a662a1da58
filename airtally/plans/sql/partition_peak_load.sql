SELECT topic, partition_no, sent_day, sum(n)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
    max(n) AS peak_messages, first(interval_ms ORDER BY n DESC, interval_ms) AS peak_start_ms,
    count(*) FILTER (n > 300) AS intervals_over
FROM (
    SELECT topic, partition_no, sent_day, floor(sent_ms / 3000)::BIGINT * 3000 AS interval_ms, count(*) AS n,
        sum(coalesce(strlen(payload), 0)) AS bytes
    FROM messages GROUP BY ALL)
GROUP BY ALL
