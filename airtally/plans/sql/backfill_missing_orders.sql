SELECT request_id, file_name, line_no, day, province, is_success, fee::DOUBLE AS fee, cost_ms
FROM logged_orders WHERE request_id NOT IN (SELECT request_id FROM topups)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY file_name, line_no) = 1
