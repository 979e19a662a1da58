WITH entries AS (
    SELECT group_name, topic, partition_no, until_offset AS entry FROM stored_offsets WHERE is_valid
), subscribed AS (
    SELECT group_name, topup_messages.*
    FROM (SELECT group_name, list(topic) FILTER (is_valid) AS topics FROM stored_offsets GROUP BY group_name)
    JOIN topup_messages ON topics IS NULL OR list_contains(topics, topic)
), marked AS (
    SELECT *, msg_offset >= coalesce(entry, msg_offset) AS is_delivered
    FROM subscribed FULL JOIN entries USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no,
    CASE WHEN entry IS NULL THEN 'new' WHEN count(msg_offset) > 0 THEN 'stored' ELSE 'absent' END AS origin,
    coalesce(entry, min(msg_offset)) AS from_offset, count(*) FILTER (is_delivered) AS messages,
    coalesce(sum(strlen(payload)) FILTER (is_delivered), 0)::BIGINT AS payload_bytes,
    coalesce(max(msg_offset) FILTER (is_delivered) + 1, entry) AS until_offset
FROM marked GROUP BY group_name, topic, partition_no, entry
