SELECT topic, partition_no, msg_offset, sent_at, payload
FROM topup_messages
LEFT JOIN (SELECT * FROM stored_offsets WHERE group_name = 'monitor-audit') USING (topic, partition_no)
WHERE until_offset IS NULL OR msg_offset >= until_offset
