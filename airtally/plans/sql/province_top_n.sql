SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::INTEGER AS place,
    province, count(*) AS total,
    round((count(*) FILTER (is_success) / count(*) * 100)::VARCHAR::DECIMAL(38, 30), 1)::DOUBLE AS success_pct,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM topups GROUP BY day, province QUALIFY place <= 10
