SELECT day, name AS province, count(*) AS total, count(*) FILTER (is_success) AS success, sum(fee)::DOUBLE AS money
FROM (
    SELECT *, coalesce((
        SELECT last(name ORDER BY valid_from, update_id) FROM usable_updates u
        WHERE u.province_code = t.province_code AND u.valid_from <= t.sent_at), province) AS name
    FROM topups t)
GROUP BY day, name
