SELECT day, total, success, money::DOUBLE AS money, time_ms, false AS is_rebuilt
FROM stored_days WHERE day <> '20170412'
UNION ALL
SELECT '20170412', count(*), count(*) FILTER (is_success), coalesce(sum(fee), 0)::DOUBLE,
    coalesce(sum(cost_ms), 0)::BIGINT, true
FROM topups WHERE day = '20170412'
