-- Per supplier name: unpaid instalments overdue before 2026-06-30 and due on that day and the two after, in roubles.
WITH inst AS (
  SELECT c.brewery_id, c.exchange_rate, p.id, p.due_date, p.amount_usd
  FROM purchase_contract c, UNNEST(c.payment_plan) AS t(p)),
u AS (
  SELECT b.name AS supplier_name, i.due_date, i.amount_usd * i.exchange_rate AS rub,
         NOT EXISTS (SELECT 1 FROM outgoing_payment o WHERE o.payment_plan_item_id = i.id) AS unpaid
  FROM inst i JOIN brewery b ON b.id = i.brewery_id),
a AS (
  SELECT supplier_name,
    SUM(CASE WHEN unpaid AND due_date < DATE '2026-06-30' THEN rub ELSE 0 END) AS overdue,
    SUM(CASE WHEN unpaid AND due_date = DATE '2026-06-30' THEN rub ELSE 0 END) AS d0,
    SUM(CASE WHEN unpaid AND due_date = DATE '2026-07-01' THEN rub ELSE 0 END) AS d1,
    SUM(CASE WHEN unpaid AND due_date = DATE '2026-07-02' THEN rub ELSE 0 END) AS d2
  FROM u GROUP BY supplier_name)
SELECT supplier_name, CASE WHEN overdue > 0 THEN 'Да' ELSE 'Нет' END AS has_overdue,
  CAST(ROUND(overdue, 2) AS DECIMAL(38,2)) AS overdue_rub,
  CAST(ROUND(d0, 2) AS DECIMAL(38,2)) AS due_d0,
  CAST(ROUND(d1, 2) AS DECIMAL(38,2)) AS due_d1,
  CAST(ROUND(d2, 2) AS DECIMAL(38,2)) AS due_d2
FROM a ORDER BY supplier_name
