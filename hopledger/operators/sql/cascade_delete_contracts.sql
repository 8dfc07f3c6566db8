-- Sales contracts ending before they start: deleted with their plan items unless payments or shipments reference them.
WITH req AS (SELECT DISTINCT id AS contract_id FROM delivery_contract WHERE end_date < start_date),
b AS (
  SELECT r.contract_id,
    CASE WHEN EXISTS (SELECT 1 FROM incoming_payment p WHERE p.contract_id = r.contract_id) THEN 'incoming_payment'
         WHEN EXISTS (SELECT 1 FROM transfer_document_item t WHERE t.contract_id = r.contract_id) THEN 'transfer_document_item'
    END AS blocked_by
  FROM req r)
SELECT b.contract_id, b.blocked_by IS NULL AS deleted, b.blocked_by,
  CAST(CASE WHEN b.blocked_by IS NULL THEN (SELECT COUNT(*) FROM delivery_plan_item d WHERE d.contract_id = b.contract_id) ELSE 0 END AS BIGINT) AS plan_items_deleted
FROM b
