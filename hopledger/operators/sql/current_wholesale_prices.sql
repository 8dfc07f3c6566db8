-- The catalogue repriced at the rate of the latest supplier payment on or before 2026-06-30.
WITH r AS (
  SELECT ARG_MAX(exchange_rate, (payment_date, seq)) AS rate
  FROM (SELECT DISTINCT * FROM outgoing_payment) WHERE payment_date <= DATE '2026-06-30'),
p AS (SELECT b.id, b.last_price_usd, b.wholesale_price_rub, r.rate,
             ROUND_EVEN(b.last_price_usd * r.rate, 2) AS rub FROM beer b, r),
w AS (SELECT *, ROUND_EVEN(rub * 1.3, 2) AS whole FROM p)
SELECT id AS beer_id, rate, CAST(rub AS DECIMAL(14,2)) AS price_rub, CAST(whole AS DECIMAL(14,2)) AS wholesale_rub,
  CAST(ROUND_EVEN(whole * 1.15, 2) AS DECIMAL(14,2)) AS retail_rub,
  CAST(whole AS DECIMAL(14,2)) IS DISTINCT FROM wholesale_price_rub AS changed
FROM w
