-- Completion of each delivery plan item from shipments of its own product against it.
WITH s AS (SELECT plan_item_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM transfer_document_item) GROUP BY 1, 2)
SELECT p.id AS plan_item_id, p.contract_id, p.quantity, CAST(COALESCE(s.q, 0) AS DECIMAL(38,3)) AS shipped,
  COALESCE(s.q, 0) >= p.quantity AS is_completed, COALESCE(s.q, 0) > p.quantity AS over_shipped,
  (COALESCE(s.q, 0) >= p.quantity) IS DISTINCT FROM p.is_completed AS stored_differs
FROM delivery_plan_item p LEFT JOIN s ON s.plan_item_id = p.id AND s.beer_id = p.beer_id
