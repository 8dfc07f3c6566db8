-- Catalogue prices from the highest-id contract listing each product with a price.
WITH it AS (
  SELECT c.id AS contract_id, c.exchange_rate, u.pos, u.item
  FROM purchase_contract c,
       UNNEST(c.items) WITH ORDINALITY AS u(item, pos)
  WHERE u.item.beer_id IS NOT NULL AND u.item.price_usd IS NOT NULL),
src AS (
  SELECT item.beer_id AS beer_id, ARG_MAX(item.price_usd, (contract_id, -pos)) AS usd,
         ARG_MAX(exchange_rate, (contract_id, -pos)) AS rate, MAX(contract_id) AS cid
  FROM it GROUP BY 1)
SELECT b.id AS beer_id,
  CAST(COALESCE(s.usd, b.last_price_usd) AS DECIMAL(12,2)) AS last_price_usd,
  CAST(CASE WHEN s.cid IS NULL THEN b.last_price_rub ELSE ROUND_EVEN(s.usd * s.rate, 2) END AS DECIMAL(14,2)) AS last_price_rub,
  CAST(CASE WHEN s.cid IS NULL THEN b.wholesale_price_rub ELSE ROUND_EVEN(ROUND_EVEN(s.usd * s.rate, 2) * 1.3, 2) END AS DECIMAL(14,2)) AS wholesale_price_rub,
  b.retail_price_rub, s.cid AS source_contract_id
FROM beer b LEFT JOIN src s ON s.beer_id = b.id
