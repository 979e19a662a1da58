SELECT group_name, field_name, is_valid, topic, partition_no, until_offset FROM stored_offsets
