SELECT hour, province, failures, source_rows FROM stored_failures
