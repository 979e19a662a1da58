SELECT topic, partition_no, max(msg_offset) + 1 AS until_offset FROM topup_messages GROUP BY ALL
