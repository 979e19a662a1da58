SELECT s.request_id, s.sent_at AS submit_sent, o.sent_at AS notify_sent, o.sent_ms - s.sent_ms AS wait_ms, o.is_success
FROM messages s LEFT JOIN topups o ON o.request_id = s.request_id AND abs(o.sent_ms - s.sent_ms) <= 600000
WHERE s.is_submit
