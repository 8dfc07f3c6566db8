-- Per product and warehouse: the latest receipt date and the prices on its chosen line.
SELECT beer_id, warehouse_id, MAX(invoice_date) AS last_date,
  ARG_MAX(invoice_id, (invoice_date, invoice_id, seq)) AS invoice_id,
  ARG_MAX(price_usd, (invoice_date, invoice_id, seq)) AS price_usd,
  ARG_MAX(price_rub, (invoice_date, invoice_id, seq)) AS price_rub
FROM (SELECT DISTINCT * FROM invoice_item) GROUP BY beer_id, warehouse_id
