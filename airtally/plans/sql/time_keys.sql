SELECT topic, partition_no, msg_offset, request_id, day, hour, minute, start_ms FROM topups
