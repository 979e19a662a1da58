SELECT topic, partition_no, msg_offset, reason, still_counted, payload FROM message_faults
