SELECT day, province AS old_province, name AS new_province, count(*) AS total, count(*) FILTER (is_success) AS success,
    sum(fee)::DOUBLE AS money
FROM topups
JOIN (SELECT province_code, last(name ORDER BY valid_from, update_id) AS name FROM usable_updates GROUP BY ALL)
    USING (province_code)
WHERE name <> province GROUP BY ALL
