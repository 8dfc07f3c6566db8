-- Per warehouse: capacity, stock, free room, share of capacity used and whether it is full.
WITH u AS (SELECT warehouse_id, SUM(quantity) AS used FROM warehouse_stock GROUP BY 1)
SELECT w.id AS warehouse_id, w.code, w.capacity,
  CAST(COALESCE(u.used, 0) AS DECIMAL(38,3)) AS stock,
  CAST(w.capacity - COALESCE(u.used, 0) AS DECIMAL(38,3)) AS free_room,
  CAST(CASE WHEN w.capacity > 0 THEN ROUND(COALESCE(u.used, 0) * 100 / w.capacity, 2) END AS DECIMAL(38,2)) AS utilisation_pct,
  COALESCE(u.used, 0) >= w.capacity AS is_full
FROM warehouse w LEFT JOIN u ON u.warehouse_id = w.id
