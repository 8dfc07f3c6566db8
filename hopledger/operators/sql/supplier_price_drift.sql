-- Per distinct receipt line: USD price against the contract's agreed price and the product's previous receipt.
WITH l AS (SELECT DISTINCT * FROM invoice_item),
agreed AS (
  SELECT c.id AS contract_id, u.item.beer_id AS beer_id, ARG_MIN(u.item.price_usd, u.pos) AS p
  FROM purchase_contract c, UNNEST(c.items) WITH ORDINALITY AS u(item, pos) GROUP BY 1, 2),
w AS (
  SELECT l.*, LAG(price_usd) OVER (PARTITION BY beer_id ORDER BY invoice_date, invoice_id, seq) AS prev FROM l)
SELECT w.seq, w.invoice_id, w.contract_id, w.beer_id, w.invoice_date, w.price_usd,
  a.p AS contract_price_usd, w.prev AS previous_price_usd,
  CAST(w.price_usd - a.p AS DECIMAL(13,2)) AS diff_vs_contract,
  CAST(w.price_usd - w.prev AS DECIMAL(13,2)) AS diff_vs_previous
FROM w LEFT JOIN agreed a ON a.contract_id = w.contract_id AND a.beer_id = w.beer_id
