SELECT topic, partition_no, msg_offset, is_order, service_name, interface_result, business_result,
    amount::DOUBLE AS amount, request_id, receive_time, province_code
FROM messages WHERE is_accepted
