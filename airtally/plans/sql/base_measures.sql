SELECT topic, partition_no, msg_offset, day, hour, minute, province, is_success, fee::DOUBLE AS fee,
    fee <> 0 AS is_paid, cost_ms
FROM topups
