-- Per product: stock, distinct contracting venues, first and last receipt date, and the USD price of the last receipt.
WITH lines AS (SELECT DISTINCT * FROM invoice_item),
st AS (SELECT beer_id, SUM(quantity) AS stock FROM warehouse_stock GROUP BY beer_id),
v AS (
  SELECT i.beer_id, COUNT(DISTINCT c.venue_id) AS n
  FROM delivery_contract c, UNNEST(c.items) AS t(i) WHERE i.beer_id IS NOT NULL GROUP BY i.beer_id),
r AS (
  SELECT beer_id, MIN(invoice_date) AS first_date, MAX(invoice_date) AS last_date,
         ARG_MAX(price_usd, (invoice_date, invoice_id, price_usd)) AS last_price
  FROM lines GROUP BY beer_id)
SELECT b.id AS beer_id, b.name, CAST(COALESCE(st.stock, 0) AS DECIMAL(38,3)) AS total_stock,
  CAST(COALESCE(v.n, 0) AS BIGINT) AS venues_count, r.last_date, r.first_date,
  CAST(r.last_price AS DECIMAL(12,2)) AS last_price_usd
FROM beer b LEFT JOIN st ON st.beer_id = b.id LEFT JOIN v ON v.beer_id = b.id
LEFT JOIN r ON r.beer_id = b.id
ORDER BY b.name, b.id
