-- Ids above the current maximum for new prepayments in contract order, with their plan-item links.
WITH v AS (
  SELECT c.id AS contract_id,
    COALESCE((SELECT SUM(i.quantity * i.price_rub) FROM UNNEST(c.items) AS t(i)), 0) AS value
  FROM delivery_contract c),
n AS (
  SELECT contract_id, (SELECT MAX(id) FROM incoming_payment) + ROW_NUMBER() OVER (ORDER BY contract_id) AS payment_id
  FROM v WHERE value > 0)
SELECT n.contract_id, CAST(n.payment_id AS BIGINT) AS payment_id, p.id AS plan_item_id
FROM n LEFT JOIN delivery_plan_item p ON p.contract_id = n.contract_id
