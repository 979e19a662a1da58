SELECT file_name, count(*) AS line_count, count(*) FILTER (sent = 0) AS unsent,
    count(*) FILTER (sent > 0 AND sent < logged) AS undersent, count(*) FILTER (sent = logged) AS matched,
    count(*) FILTER (sent > logged) AS oversent, min(line_no) FILTER (sent = 0) AS first_unsent_line
FROM (
    SELECT *, count(*) OVER (PARTITION BY line_text) AS logged,
        (SELECT count(*) FROM topup_messages WHERE payload = line_text) AS sent
    FROM topup_log_lines)
GROUP BY file_name
