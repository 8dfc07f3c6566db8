-- The rate of the latest supplier payment on or before each day, ties by highest seq.
WITH pay AS (SELECT DISTINCT * FROM outgoing_payment),
d AS (
  SELECT payment_date, ARG_MAX(exchange_rate, seq) AS rate FROM pay GROUP BY payment_date),
cal AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY) AS t(x))
SELECT cal.day, d.rate, d.payment_date AS rate_date
FROM cal ASOF LEFT JOIN d ON cal.day >= d.payment_date
