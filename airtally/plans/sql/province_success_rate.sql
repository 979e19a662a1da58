SELECT province, count(*) AS total,
    round((count(*) FILTER (is_success) / count(*) * 100)::VARCHAR::DECIMAL(38, 30), 1)::DOUBLE AS success_pct,
    row_number() OVER (ORDER BY count(*) DESC, province)::INTEGER AS place
FROM topups GROUP BY province
