-- Per supplier instalment: paid so far, owed, status and whether it is overdue on 2026-06-30.
WITH pay AS (
  SELECT payment_plan_item_id AS id, SUM(amount_usd) AS paid, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM outgoing_payment) GROUP BY 1),
inst AS (
  SELECT p.id, c.id AS contract_id, p.due_date, p.amount_usd, c.exchange_rate
  FROM purchase_contract c, UNNEST(c.payment_plan) AS t(p)),
j AS (
  SELECT i.*, COALESCE(pay.paid, 0) AS paid_usd, pay.n,
         GREATEST(i.amount_usd - COALESCE(pay.paid, 0), 0) AS owed
  FROM inst i LEFT JOIN pay ON pay.id = i.id)
SELECT id AS instalment_id, contract_id, due_date, amount_usd,
  CAST(paid_usd AS DECIMAL(38,2)) AS paid_usd, CAST(owed AS DECIMAL(38,2)) AS owed_usd,
  CAST(ROUND(owed * exchange_rate, 2) AS DECIMAL(38,2)) AS owed_rub,
  CASE WHEN n IS NULL THEN 'unpaid'
       WHEN paid_usd > 0 AND paid_usd < amount_usd THEN 'partial'
       WHEN paid_usd = amount_usd THEN 'paid'
       WHEN paid_usd > amount_usd THEN 'overpaid' ELSE 'partial' END AS status,
  owed > 0 AND due_date < DATE '2026-06-30' AS overdue
FROM j
