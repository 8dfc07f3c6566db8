-- One full prepayment per sales contract with a positive value, over all its plan items.
WITH v AS (
  SELECT c.id, c.start_date,
    COALESCE((SELECT SUM(i.quantity * i.price_rub) FROM UNNEST(c.items) AS t(i)), 0) AS value
  FROM delivery_contract c),
p AS (SELECT contract_id, LIST(id ORDER BY id) AS ids FROM delivery_plan_item GROUP BY contract_id)
SELECT v.id AS contract_id, CAST(ROUND_EVEN(v.value, 2) AS DECIMAL(38,2)) AS amount,
  CAST(v.start_date - 1 AS DATE) AS payment_date, COALESCE(p.ids, []::BIGINT[]) AS plan_item_ids
FROM v LEFT JOIN p ON p.contract_id = v.id WHERE v.value > 0
