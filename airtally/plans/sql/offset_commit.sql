WITH committed AS (
    SELECT 'monitor-main' AS group_name, topic || '-' || partition_no AS field_name,
        (max(msg_offset) + 1)::VARCHAR AS new_value
    FROM topup_messages
    LEFT JOIN (SELECT * FROM stored_offsets WHERE group_name = 'monitor-main') USING (topic, partition_no)
    WHERE until_offset IS NULL OR msg_offset >= until_offset GROUP BY topic, partition_no
)
SELECT group_name, field_name, coalesce(new_value, field_value) AS field_value,
    CASE WHEN new_value IS NULL THEN 'kept' WHEN field_value IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM offset_hashes FULL JOIN committed USING (group_name, field_name)
