SELECT request_id, province, business_result, fee::DOUBLE AS fee, end_ms,
    count(*) OVER (PARTITION BY request_id) AS notifications
FROM topups QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_ms DESC NULLS LAST, arrival DESC) = 1
