-- Per brewery: purchase contracts, received contracts and days from contract date to first receipt.
WITH f AS (SELECT contract_id, MIN(invoice_date) AS fr FROM (SELECT DISTINCT * FROM invoice_item) GROUP BY 1),
t AS (
  SELECT c.brewery_id, f.fr, CAST(f.fr - c.contract_date AS INTEGER) AS days
  FROM purchase_contract c LEFT JOIN f ON f.contract_id = c.id)
SELECT brewery_id, CAST(COUNT(*) AS BIGINT) AS contracts, CAST(COUNT(fr) AS BIGINT) AS received_contracts,
  CAST(ROUND(AVG(days), 1) AS DECIMAL(10,1)) AS avg_days_to_receipt, MAX(days) AS max_days_to_receipt
FROM t GROUP BY brewery_id
