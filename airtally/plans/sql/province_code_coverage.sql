SELECT province_code, coalesce(name, 'UNKNOWN') AS province,
    CASE WHEN name IS NULL THEN 'unknown' WHEN count(request_id) = 0 THEN 'unused' ELSE 'matched' END AS status,
    count(request_id) AS total, coalesce(sum(fee), 0)::DOUBLE AS money
FROM topups FULL JOIN province_names USING (province_code) GROUP BY province_code, name
