SELECT hour, province, count(*) FILTER (NOT is_success) AS failures FROM topups GROUP BY hour, province
