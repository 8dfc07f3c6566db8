-- Plan, payment and completion status of each sales contract.
WITH s AS (SELECT plan_item_id, beer_id, SUM(quantity) AS q FROM (SELECT DISTINCT * FROM transfer_document_item) GROUP BY 1, 2),
pi AS (
  SELECT p.id, p.contract_id, COALESCE(s.q, 0) >= p.quantity AS done
  FROM delivery_plan_item p LEFT JOIN s ON s.plan_item_id = p.id AND s.beer_id = p.beer_id),
paid AS (SELECT DISTINCT contract_id, UNNEST(plan_item_ids) AS pid FROM incoming_payment),
agg AS (
  SELECT pi.contract_id, COUNT(*) AS n, COUNT(paid.pid) AS np, BOOL_AND(pi.done) AS all_done,
         BOOL_AND(paid.pid IS NOT NULL) AS all_paid
  FROM pi LEFT JOIN paid ON paid.contract_id = pi.contract_id AND paid.pid = pi.id GROUP BY 1)
SELECT c.id AS contract_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS plan_items, CAST(COALESCE(a.np, 0) AS BIGINT) AS paid_items,
  COALESCE(a.n, 0) > 0 AND COALESCE(a.all_done, FALSE) AS plan_completed,
  COALESCE(a.n, 0) > 0 AND COALESCE(a.all_paid, FALSE) AS is_paid,
  COALESCE(a.n, 0) > 0 AND COALESCE(a.all_done, FALSE) AND COALESCE(a.all_paid, FALSE) AS is_completed
FROM delivery_contract c LEFT JOIN agg a ON a.contract_id = c.id
