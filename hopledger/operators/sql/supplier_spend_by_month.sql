-- Per brewery and month: goods received in USD and roubles.
SELECT c.brewery_id, CAST(DATE_TRUNC('month', l.invoice_date) AS DATE) AS month,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(ROUND(SUM(l.quantity * l.price_usd), 2) AS DECIMAL(38,2)) AS received_usd,
  CAST(ROUND(SUM(l.quantity * l.price_rub), 2) AS DECIMAL(38,2)) AS received_rub
FROM (SELECT DISTINCT * FROM invoice_item) l JOIN purchase_contract c ON c.id = l.contract_id
GROUP BY 1, 2
