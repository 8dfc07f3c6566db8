-- Enumeration values outside their allowed lists, with the number of distinct rows holding each.
SELECT 'venue' AS table_name, 'type' AS column_name, type AS value, COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM venue) WHERE type NOT IN ('bar', 'pub', 'brasserie', 'club', 'shop') GROUP BY type
UNION ALL
SELECT 'outgoing_payment', 'purchase_type', purchase_type, COUNT(*)
FROM (SELECT DISTINCT * FROM outgoing_payment)
WHERE purchase_type NOT IN ('initiative', 'order', 'stock_balance') GROUP BY purchase_type
