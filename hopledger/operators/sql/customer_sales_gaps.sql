-- Per venue with sales since 2026-01-01: revenue, units, and whether sale days were ever more than 90 days apart.
WITH lines AS (SELECT DISTINCT * FROM transfer_document_item),
d AS (
  SELECT c.venue_id, l.transfer_date AS day, SUM(l.quantity) AS q,
         COALESCE(SUM(l.quantity * l.actual_price), 0) AS m
  FROM lines l JOIN delivery_contract c ON c.id = l.contract_id
  WHERE l.transfer_date >= DATE '2026-01-01'
  GROUP BY c.venue_id, l.transfer_date),
g AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY venue_id ORDER BY day) AS gap FROM d),
v AS (
  SELECT venue_id, SUM(m) AS m, SUM(q) AS q, MAX(gap) AS max_gap FROM g GROUP BY venue_id)
SELECT v.venue_id, n.name AS venue_name,
  CAST(ROUND(v.m, 2) AS DECIMAL(38,2)) AS sales_rub,
  CAST(v.q AS DECIMAL(38,3)) AS qty_sold,
  CASE WHEN COALESCE(v.max_gap, 0) > 90 THEN 'Да' ELSE 'Нет' END AS had_gap
FROM v LEFT JOIN venue n ON n.id = v.venue_id
ORDER BY v.m DESC, v.venue_id
