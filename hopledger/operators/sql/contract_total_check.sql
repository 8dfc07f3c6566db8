-- Stated USD total of each purchase contract against the sum of its lines.
WITH s AS (
  SELECT c.id, c.total_amount_usd,
    ROUND_EVEN(COALESCE((SELECT SUM(i.quantity * i.price_usd) FROM UNNEST(c.items) AS t(i)), 0), 2) AS lines
  FROM purchase_contract c)
SELECT id AS contract_id, total_amount_usd, CAST(lines AS DECIMAL(38,2)) AS lines_usd,
  CAST(total_amount_usd - lines AS DECIMAL(38,2)) AS difference, total_amount_usd - lines = 0 AS matches
FROM s
