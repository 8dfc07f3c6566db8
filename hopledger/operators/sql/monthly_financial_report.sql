-- Per calendar month: roubles paid to suppliers, received from venues, and the net.
WITH o AS (
  SELECT CAST(DATE_TRUNC('month', payment_date) AS DATE) AS month, COUNT(*) AS n,
         SUM(amount_usd * exchange_rate) AS paid
  FROM (SELECT DISTINCT * FROM outgoing_payment) GROUP BY 1),
i AS (
  SELECT CAST(DATE_TRUNC('month', payment_date) AS DATE) AS month, COUNT(*) AS n, SUM(amount) AS rec
  FROM incoming_payment GROUP BY 1)
SELECT COALESCE(o.month, i.month) AS month,
  CAST(COALESCE(o.n, 0) AS BIGINT) AS payments_out,
  CAST(ROUND(COALESCE(o.paid, 0), 2) AS DECIMAL(38,2)) AS paid_out_rub,
  CAST(COALESCE(i.n, 0) AS BIGINT) AS payments_in,
  CAST(ROUND(COALESCE(i.rec, 0), 2) AS DECIMAL(38,2)) AS received_rub,
  CAST(ROUND(COALESCE(i.rec, 0), 2) - ROUND(COALESCE(o.paid, 0), 2) AS DECIMAL(38,2)) AS net_rub
FROM o FULL OUTER JOIN i ON o.month = i.month
