-- Closing stock from replaying receipts and shipments per warehouse and product, floored at zero after each step.
WITH RECURSIVE mv AS (
  SELECT warehouse_id, beer_id, invoice_date AS day, 0 AS kind, seq AS o1, 0 AS o2, quantity AS q, quantity AS m
  FROM (SELECT DISTINCT * FROM invoice_item)
  UNION ALL
  SELECT warehouse_id, beer_id, transfer_date, 1, document_id, beer_id, quantity, -quantity
  FROM (SELECT DISTINCT * FROM transfer_document_item)),
n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY warehouse_id, beer_id ORDER BY day, kind, o1, o2, q) AS i FROM mv),
run AS (
  SELECT warehouse_id, beer_id, i, CAST(GREATEST(0, m) AS DECIMAL(38,3)) AS bal,
         CAST(GREATEST(0, -m) AS DECIMAL(38,3)) AS unmet
  FROM n WHERE i = 1
  UNION ALL
  SELECT n.warehouse_id, n.beer_id, n.i, CAST(GREATEST(0, r.bal + n.m) AS DECIMAL(38,3)),
         CAST(r.unmet + GREATEST(0, -(r.bal + n.m)) AS DECIMAL(38,3))
  FROM run r JOIN n ON n.warehouse_id = r.warehouse_id AND n.beer_id = r.beer_id AND n.i = r.i + 1),
last AS (SELECT warehouse_id, beer_id, ARG_MAX(bal, i) AS closing, ARG_MAX(unmet, i) AS unmet FROM run GROUP BY 1, 2),
tot AS (
  SELECT warehouse_id, beer_id, SUM(CASE WHEN kind = 0 THEN q ELSE 0 END) AS received,
         SUM(CASE WHEN kind = 1 THEN q ELSE 0 END) AS shipped
  FROM mv GROUP BY 1, 2)
SELECT t.warehouse_id, t.beer_id, CAST(t.received AS DECIMAL(38,3)) AS received,
  CAST(t.shipped AS DECIMAL(38,3)) AS shipped, l.unmet, l.closing
FROM tot t JOIN last l USING (warehouse_id, beer_id)
