WITH standing AS (
    SELECT days.request_id, days.sent_day, day, fee
    FROM (SELECT DISTINCT request_id, sent_day FROM topups) days
    JOIN topups ON topups.request_id = days.request_id AND topups.sent_day <= days.sent_day
    QUALIFY row_number() OVER (
        PARTITION BY days.request_id, days.sent_day ORDER BY end_ms DESC NULLS LAST, arrival DESC) = 1
), postings AS (
    SELECT *, lag(fee) OVER (PARTITION BY request_id ORDER BY sent_day) AS old_fee
    FROM standing QUALIFY fee IS DISTINCT FROM old_fee
)
SELECT sent_day, day, count(*) - count(old_fee) AS booked,
    coalesce(sum(fee) FILTER (old_fee IS NULL), 0)::DOUBLE AS booked_money,
    count(old_fee) AS corrections, coalesce(sum(fee::DECIMAL(19, 2) - old_fee), 0)::DOUBLE AS corrected_money,
    (sum(sum(fee::DECIMAL(19, 2) - coalesce(old_fee, 0))) OVER (PARTITION BY day ORDER BY sent_day))::DOUBLE AS balance
FROM postings GROUP BY sent_day, day
