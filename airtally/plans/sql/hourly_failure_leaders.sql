WITH top_results AS (
    SELECT hour, province, business_result AS top_result
    FROM topups WHERE NOT is_success AND business_result IS NOT NULL GROUP BY hour, province, business_result
    QUALIFY row_number() OVER (PARTITION BY hour, province ORDER BY count(*) DESC, business_result) = 1
),
hours AS (
    SELECT hour, province, count(*) AS total, count(*) FILTER (NOT is_success) AS failures FROM topups GROUP BY ALL)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY failures DESC, province)::INTEGER AS place, province,
    failures,
    round((failures / total * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS fail_pct, top_result
FROM hours LEFT JOIN top_results USING (hour, province) WHERE failures > 0 QUALIFY place <= 3
