-- Sales-contract lines priced at the catalogue wholesale price, 300.00 when missing or zero.
WITH l AS (
  SELECT c.id AS contract_id, CAST(u.pos AS INTEGER) AS line_no, u.item.beer_id AS beer_id,
         u.item.quantity AS quantity, u.item.price_rub AS stated_price
  FROM delivery_contract c, UNNEST(c.items) WITH ORDINALITY AS u(item, pos))
SELECT l.contract_id, l.line_no, l.beer_id, l.quantity, l.stated_price,
  CAST(CASE WHEN b.wholesale_price_rub IS NULL OR b.wholesale_price_rub = 0 THEN 300.00
            ELSE b.wholesale_price_rub END AS DECIMAL(14,2)) AS list_price,
  CAST(ROUND_EVEN(l.quantity * CAST(CASE WHEN b.wholesale_price_rub IS NULL OR b.wholesale_price_rub = 0 THEN 300.00
            ELSE b.wholesale_price_rub END AS DECIMAL(14,2)), 2) AS DECIMAL(38,2)) AS amount
FROM l LEFT JOIN beer b ON b.id = l.beer_id
