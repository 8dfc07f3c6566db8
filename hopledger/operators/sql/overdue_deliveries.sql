-- Plan items past their date on 2026-06-30 without full shipment.
WITH s AS (SELECT plan_item_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM transfer_document_item) GROUP BY 1, 2),
p AS (
  SELECT p.*, COALESCE(s.q, 0) AS shipped
  FROM delivery_plan_item p LEFT JOIN s ON s.plan_item_id = p.id AND s.beer_id = p.beer_id)
SELECT p.id AS plan_item_id, p.contract_id, c.venue_id, p.beer_id, p.planned_date, p.quantity,
  CAST(p.shipped AS DECIMAL(38,3)) AS shipped, CAST(p.quantity - p.shipped AS DECIMAL(38,3)) AS missing,
  CAST(DATE '2026-06-30' - p.planned_date AS INTEGER) AS days_late
FROM p LEFT JOIN delivery_contract c ON c.id = p.contract_id
WHERE p.planned_date < DATE '2026-06-30' AND p.shipped < p.quantity
