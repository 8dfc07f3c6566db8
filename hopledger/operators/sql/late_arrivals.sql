-- Feed rows dated more than 14 days before the latest date among earlier arrivals.
WITH o AS (
  SELECT 'outgoing_payment' AS feed, seq, payment_date AS d FROM (SELECT DISTINCT * FROM outgoing_payment)
  UNION ALL SELECT 'invoice_item', seq, invoice_date FROM (SELECT DISTINCT * FROM invoice_item)),
w AS (
  SELECT feed, seq, d, MAX(d) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM o)
SELECT feed, seq, d AS business_date, seen AS seen_date, CAST(seen - d AS INTEGER) AS days_late
FROM w WHERE seen - d > 14
