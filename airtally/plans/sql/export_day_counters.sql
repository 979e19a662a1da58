SELECT day AS day_key, unnest(['total', 'success', 'money', 'time']) AS field_name,
    unnest([total::VARCHAR, success::VARCHAR, money::VARCHAR, time_ms::VARCHAR]) AS field_value
FROM (
    SELECT day, count(*) AS total, count(*) FILTER (is_success) AS success, sum(fee) AS money, sum(cost_ms) AS time_ms
    FROM topups GROUP BY day)
