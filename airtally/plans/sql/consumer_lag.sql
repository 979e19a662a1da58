SELECT group_name, topic, partition_no, until_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (until_offset IS NULL OR msg_offset >= until_offset) AS unread,
    min(sent_at) FILTER (until_offset IS NULL OR msg_offset >= until_offset) AS oldest_unread,
    CASE WHEN until_offset IS NULL THEN 'new' WHEN until_offset < min(msg_offset) THEN 'expired'
        WHEN until_offset > end_offset THEN 'ahead' WHEN until_offset = end_offset THEN 'current'
        ELSE 'behind' END AS status
FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_hashes)) AS group_name FROM topup_messages)
LEFT JOIN stored_offsets USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, until_offset
