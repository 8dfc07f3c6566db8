-- Exact repeated rows per feed table.
WITH g AS (
  SELECT 'outgoing_payment' AS t, COUNT(*) AS c FROM outgoing_payment
  GROUP BY id, payment_plan_item_id, accountant_id, payment_date, amount_usd, exchange_rate, purchase_type, seq
  UNION ALL
  SELECT 'invoice_item', COUNT(*) FROM invoice_item
  GROUP BY invoice_id, contract_id, warehouse_id, invoice_date, beer_id, quantity, price_usd, price_rub, seq
  UNION ALL
  SELECT 'transfer_document_item', COUNT(*) FROM transfer_document_item
  GROUP BY document_id, contract_id, plan_item_id, warehouse_id, sales_manager_id, transfer_date, beer_id,
           quantity, actual_price)
SELECT t AS table_name, CAST(SUM(c) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
  CAST(COUNT(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups,
  CAST(SUM(c) - COUNT(*) AS BIGINT) AS extra_rows, CAST(MAX(c) AS BIGINT) AS max_copies
FROM g GROUP BY t
