SELECT *, (sum(failures) OVER own - failures + 1) / (sum(total) OVER own - total + 2) AS baseline,
    (failures - total * baseline) / sqrt(total * baseline * (1 - baseline)) AS z_score
FROM (SELECT province, hour, count(*) AS total, count(*) FILTER (NOT is_success) AS failures FROM topups GROUP BY ALL)
WINDOW own AS (PARTITION BY province) QUALIFY total >= 10 AND z_score >= 4
