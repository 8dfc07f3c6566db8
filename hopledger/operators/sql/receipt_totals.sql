-- USD and rouble totals of each goods receipt; the USD total is converted at the contract rate.
WITH l AS (SELECT DISTINCT * FROM invoice_item),
h AS (
  SELECT invoice_id, ARG_MIN(contract_id, seq) AS contract_id, COUNT(*) AS n,
         SUM(quantity * price_usd) AS usd
  FROM l GROUP BY invoice_id)
SELECT h.invoice_id, h.contract_id, CAST(h.n AS BIGINT) AS line_count,
  CAST(ROUND_EVEN(h.usd, 2) AS DECIMAL(14,2)) AS total_usd,
  CAST(ROUND_EVEN(h.usd * c.exchange_rate, 2) AS DECIMAL(16,2)) AS total_rub
FROM h LEFT JOIN purchase_contract c ON c.id = h.contract_id
