-- Stock minus shipped quantities, floored at zero; shipments without a stock row are ignored.
WITH o AS (SELECT warehouse_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM transfer_document_item) GROUP BY 1, 2)
SELECT s.warehouse_id, s.beer_id,
  CAST(CASE WHEN o.q IS NULL THEN s.quantity ELSE GREATEST(0, s.quantity - o.q) END AS DECIMAL(38,3)) AS quantity
FROM warehouse_stock s LEFT JOIN o ON o.warehouse_id = s.warehouse_id AND o.beer_id = s.beer_id
