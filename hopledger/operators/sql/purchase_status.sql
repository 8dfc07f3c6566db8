-- Paid and completed status of each purchase contract from payments and receipts.
WITH inst AS (SELECT c.id AS contract_id, p.id AS iid FROM purchase_contract c, UNNEST(c.payment_plan) AS t(p)),
paid AS (
  SELECT i.contract_id, SUM(o.amount_usd) AS paid
  FROM (SELECT DISTINCT * FROM outgoing_payment) o JOIN inst i ON i.iid = o.payment_plan_item_id GROUP BY 1),
it AS (
  SELECT c.id AS contract_id, u.item.beer_id AS beer_id, ARG_MIN(u.item.quantity, u.pos) AS ordered
  FROM purchase_contract c, UNNEST(c.items) WITH ORDINALITY AS u(item, pos) GROUP BY 1, 2),
rec AS (SELECT contract_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM invoice_item) GROUP BY 1, 2),
fr AS (
  SELECT it.contract_id, BOOL_AND(COALESCE(COALESCE(rec.q, 0) >= it.ordered, FALSE)) AS fully
  FROM it LEFT JOIN rec ON rec.contract_id = it.contract_id AND rec.beer_id = it.beer_id GROUP BY 1),
s AS (
  SELECT c.id AS contract_id, COALESCE(p.paid, 0) AS paid_usd,
    COALESCE(p.paid, 0) >= c.total_amount_usd AS is_paid, COALESCE(fr.fully, FALSE) AS fully,
    c.is_paid AS sp, c.is_completed AS sc
  FROM purchase_contract c LEFT JOIN paid p ON p.contract_id = c.id LEFT JOIN fr ON fr.contract_id = c.id)
SELECT contract_id, CAST(paid_usd AS DECIMAL(38,2)) AS paid_usd, is_paid, fully AS fully_received,
  is_paid AND fully AS is_completed,
  (is_paid IS DISTINCT FROM sp) OR ((is_paid AND fully) IS DISTINCT FROM sc) AS stored_differs
FROM s
