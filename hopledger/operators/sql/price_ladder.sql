-- Rouble, wholesale and retail prices at 90 roubles per dollar, each step rounded half-even to cents.
WITH r AS (SELECT id, last_price_usd, ROUND_EVEN(last_price_usd * 90.0000, 2) AS rub FROM beer),
w AS (SELECT *, ROUND_EVEN(rub * 1.3, 2) AS whole FROM r)
SELECT id AS beer_id, last_price_usd AS price_usd, CAST(rub AS DECIMAL(14,2)) AS price_rub,
  CAST(whole AS DECIMAL(14,2)) AS wholesale_rub, CAST(ROUND_EVEN(whole * 1.15, 2) AS DECIMAL(14,2)) AS retail_rub
FROM w
