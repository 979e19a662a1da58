SELECT day, sum(total)::BIGINT AS total, sum(success)::BIGINT AS success, sum(money)::DOUBLE AS money,
    sum(time_ms)::BIGINT AS time_ms,
    CASE WHEN bool_and(is_stored) THEN 'kept' WHEN bool_or(is_stored) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM (
    SELECT day, total, success, money, time_ms, true AS is_stored FROM stored_days
    UNION ALL
    SELECT day, 1, is_success::INTEGER, fee, cost_ms, false
    FROM topups LEFT JOIN (SELECT * FROM stored_offsets WHERE group_name = 'monitor-main') USING (topic, partition_no)
    WHERE until_offset IS NULL OR msg_offset >= until_offset)
GROUP BY day
