SELECT day, province,
    row_number() OVER (PARTITION BY day, province ORDER BY cost_ms DESC, request_id)::INTEGER AS place,
    request_id, cost_ms, fee::DOUBLE AS fee
FROM (SELECT * FROM measured_topups QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival) = 1)
QUALIFY place <= 5
