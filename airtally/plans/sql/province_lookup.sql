SELECT topic, partition_no, msg_offset, request_id, province_code, province FROM topups
