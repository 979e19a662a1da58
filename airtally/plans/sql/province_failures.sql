SELECT day, province, count(*) FILTER (NOT is_success) AS failures,
    round((failures / count(*) * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS fail_pct,
    row_number() OVER (ORDER BY failures DESC, province)::INTEGER AS place
FROM topups WHERE day = '20170412' GROUP BY day, province
