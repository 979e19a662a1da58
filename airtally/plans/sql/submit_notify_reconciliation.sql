WITH asked AS (
    SELECT day, request_id, first(amount ORDER BY arrival) AS amount FROM messages WHERE is_submit GROUP BY ALL),
answered AS (SELECT day, request_id, bool_or(is_success) AS granted FROM topups GROUP BY ALL)
SELECT day, count(asked.request_id) FILTER (granted) AS succeeded,
    count(asked.request_id) FILTER (NOT granted) AS failed,
    count(*) FILTER (granted IS NULL) AS unanswered, count(*) FILTER (asked.request_id IS NULL) AS unsolicited,
    coalesce(sum(amount) FILTER (granted IS NULL), 0)::DOUBLE AS unanswered_money
FROM asked FULL JOIN answered USING (day, request_id) GROUP BY day
