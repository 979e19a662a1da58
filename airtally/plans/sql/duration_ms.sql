SELECT topic, partition_no, msg_offset, request_id, start_ms, end_ms, end_ms - start_ms AS cost_ms FROM measured_topups
