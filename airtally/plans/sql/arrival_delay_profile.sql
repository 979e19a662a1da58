SELECT topic,
    CASE WHEN delay < 0 THEN 0 WHEN delay < 10000 THEN 1 WHEN delay < 60000 THEN 2 WHEN delay < 600000 THEN 3
        WHEN delay < 3600000 THEN 4 WHEN delay < 86400000 THEN 5 ELSE 6 END AS band,
    count(*) AS total, sum(fee)::DOUBLE AS money,
    sum(count(*)) OVER (PARTITION BY topic ORDER BY band) / sum(count(*)) OVER (PARTITION BY topic) AS cumulative_share
FROM (SELECT *, sent_ms - start_ms AS delay FROM timed_topups) GROUP BY topic, band
