-- Per product: revenue and units shipped since 2026-01-01, stock, and days of cover to 2026-06-30 (181 days).
WITH lines AS (SELECT DISTINCT * FROM transfer_document_item),
s AS (
  SELECT beer_id, SUM(quantity) AS q, SUM(quantity * actual_price) AS m
  FROM lines WHERE transfer_date >= DATE '2026-01-01' GROUP BY beer_id),
st AS (SELECT beer_id, SUM(quantity) AS stock FROM warehouse_stock GROUP BY beer_id),
b AS (
  SELECT b.id AS beer_id, b.name, COALESCE(s.m, 0) AS m, COALESCE(s.q, 0) AS q,
         COALESCE(st.stock, 0) AS stock
  FROM beer b LEFT JOIN s ON s.beer_id = b.id LEFT JOIN st ON st.beer_id = b.id)
SELECT beer_id, name,
  CAST(ROUND(m, 2) AS DECIMAL(38,2)) AS sales_rub,
  CAST(q AS DECIMAL(38,3)) AS qty_sold,
  CAST(stock AS DECIMAL(38,3)) AS total_stock,
  CASE WHEN q = 0 THEN 'не определено' WHEN stock = 0 THEN '0'
       ELSE CAST(CAST(ROUND(stock * 181 / q) AS BIGINT) AS VARCHAR) || ' дн.' END AS cover,
  CASE WHEN q = 0 THEN NULL WHEN stock = 0 THEN 0
       ELSE CAST(ROUND(stock * 181 / q) AS BIGINT) END AS cover_days
FROM b ORDER BY m DESC, beer_id
