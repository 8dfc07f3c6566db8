-- Two equal instalments per purchase contract, due 30 and 60 days after the contract date.
SELECT c.id AS contract_id, CAST(n.no AS INTEGER) AS instalment_no,
  CAST(c.contract_date + n.days AS DATE) AS due_date,
  CAST(ROUND_EVEN(c.total_amount_usd * 0.5, 2) AS DECIMAL(12,2)) AS amount_usd
FROM purchase_contract c, (VALUES (1, 30), (2, 60)) AS n(no, days)
