-- Products whose stock runs out within 14 days at the average daily rate since 2026-01-01 (181 days).
WITH s AS (
  SELECT beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM transfer_document_item)
  WHERE transfer_date >= DATE '2026-01-01' GROUP BY 1),
st AS (SELECT beer_id, SUM(quantity) AS stock FROM warehouse_stock GROUP BY 1),
b AS (
  SELECT b.id AS beer_id, b.name, COALESCE(s.q, 0) AS q, COALESCE(st.stock, 0) AS stock
  FROM beer b LEFT JOIN s ON s.beer_id = b.id LEFT JOIN st ON st.beer_id = b.id)
SELECT beer_id, name, CAST(q AS DECIMAL(38,3)) AS qty_sold, CAST(stock AS DECIMAL(38,3)) AS total_stock,
  CAST(ROUND(q / 181.0, 3) AS DECIMAL(38,3)) AS daily_rate,
  CAST(ROUND(14 * q / 181.0 - stock, 3) AS DECIMAL(38,3)) AS shortfall
FROM b WHERE q > 0 AND stock * 181 < 14 * q
