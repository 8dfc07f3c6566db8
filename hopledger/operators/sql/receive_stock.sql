-- Stock plus received quantities per warehouse and product.
WITH r AS (SELECT warehouse_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM invoice_item) GROUP BY 1, 2)
SELECT COALESCE(s.warehouse_id, r.warehouse_id) AS warehouse_id, COALESCE(s.beer_id, r.beer_id) AS beer_id,
  CAST(COALESCE(s.quantity, 0) + COALESCE(r.q, 0) AS DECIMAL(38,3)) AS quantity
FROM warehouse_stock s FULL OUTER JOIN r ON r.warehouse_id = s.warehouse_id AND r.beer_id = s.beer_id
