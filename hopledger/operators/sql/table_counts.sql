-- Rows and distinct rows per table.
SELECT 'brewery' AS table_name, (SELECT COUNT(*) FROM brewery) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM brewery)) AS distinct_rows
UNION ALL SELECT 'beer', (SELECT COUNT(*) FROM beer), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM beer))
UNION ALL SELECT 'warehouse', (SELECT COUNT(*) FROM warehouse), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM warehouse))
UNION ALL SELECT 'warehouse_stock', (SELECT COUNT(*) FROM warehouse_stock), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM warehouse_stock))
UNION ALL SELECT 'venue', (SELECT COUNT(*) FROM venue), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM venue))
UNION ALL SELECT 'purchase_contract', (SELECT COUNT(*) FROM purchase_contract), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_contract))
UNION ALL SELECT 'outgoing_payment', (SELECT COUNT(*) FROM outgoing_payment), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM outgoing_payment))
UNION ALL SELECT 'invoice_item', (SELECT COUNT(*) FROM invoice_item), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_item))
UNION ALL SELECT 'delivery_contract', (SELECT COUNT(*) FROM delivery_contract), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery_contract))
UNION ALL SELECT 'delivery_plan_item', (SELECT COUNT(*) FROM delivery_plan_item), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery_plan_item))
UNION ALL SELECT 'incoming_payment', (SELECT COUNT(*) FROM incoming_payment), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incoming_payment))
UNION ALL SELECT 'transfer_document_item', (SELECT COUNT(*) FROM transfer_document_item), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transfer_document_item))
