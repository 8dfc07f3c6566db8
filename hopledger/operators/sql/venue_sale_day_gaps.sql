-- Every pause between consecutive sale days of each venue since 2026-01-01.
WITH d AS (
  SELECT DISTINCT c.venue_id, l.transfer_date AS sale_day
  FROM transfer_document_item l JOIN delivery_contract c ON c.id = l.contract_id
  WHERE l.transfer_date >= DATE '2026-01-01'),
g AS (SELECT venue_id, sale_day, LAG(sale_day) OVER (PARTITION BY venue_id ORDER BY sale_day) AS prev_day FROM d)
SELECT venue_id, sale_day, prev_day, CAST(sale_day - prev_day AS INTEGER) AS gap_days
FROM g WHERE prev_day IS NOT NULL
