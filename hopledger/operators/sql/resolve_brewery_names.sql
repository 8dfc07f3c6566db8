-- Supplier names (as stored and trimmed) resolved to ids by exact match.
WITH n AS (SELECT name FROM brewery UNION SELECT TRIM(name) FROM brewery),
c AS (SELECT name, COUNT(*) AS m, MIN(id) AS id FROM brewery GROUP BY name)
SELECT n.name, CAST(COALESCE(c.m, 0) AS BIGINT) AS matches,
  CASE WHEN c.m = 1 THEN c.id END AS brewery_id,
  CASE WHEN c.m = 1 THEN 'ok' WHEN c.m IS NULL THEN 'missing' ELSE 'ambiguous' END AS status
FROM n LEFT JOIN c ON c.name = n.name
