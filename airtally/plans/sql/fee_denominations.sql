SELECT province, (fee::DECIMAL(38, 2) * 100)::BIGINT AS fee_cents, count(*) AS paid, sum(fee)::DOUBLE AS money,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
    sum(count(*)) OVER (PARTITION BY fee) / sum(count(*)) OVER () AS national_share
FROM topups WHERE fee <> 0 GROUP BY province, fee
