-- Per venue: contracts prepaid on or before their start, paid late, or unpaid, and the average delay of late ones.
WITH f AS (SELECT contract_id, MIN(payment_date) AS fp FROM incoming_payment GROUP BY 1),
t AS (SELECT c.venue_id, CAST(f.fp - c.start_date AS INTEGER) AS delay, f.fp
      FROM delivery_contract c LEFT JOIN f ON f.contract_id = c.id)
SELECT venue_id, CAST(COUNT(*) AS BIGINT) AS contracts,
  CAST(COUNT(*) FILTER (WHERE delay <= 0) AS BIGINT) AS prepaid_contracts,
  CAST(COUNT(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_contracts,
  CAST(COUNT(*) FILTER (WHERE fp IS NULL) AS BIGINT) AS unpaid_contracts,
  CAST(ROUND(AVG(delay) FILTER (WHERE delay > 0), 1) AS DECIMAL(10,1)) AS avg_days_late
FROM t GROUP BY venue_id
