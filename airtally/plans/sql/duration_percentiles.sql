SELECT day, province, n AS measured, sorted[1] AS min_ms, sorted[(50 * n + 99) // 100] AS p50_ms,
    sorted[(95 * n + 99) // 100] AS p95_ms, sorted[(99 * n + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM (SELECT day, province, count(*) AS n, list(cost_ms ORDER BY cost_ms) AS sorted FROM measured_topups GROUP BY ALL)
