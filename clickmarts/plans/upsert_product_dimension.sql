-- Versions of each product's price: maximal runs of equal price by time, then price.
WITH o AS (
  SELECT DISTINCT product_id, event_time, price FROM shop_events
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
), f AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev FROM o
), s AS (
  SELECT product_id, price, event_time AS valid_from FROM f WHERE prev IS NULL OR prev <> price
)
SELECT product_id, price, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, price) AS valid_to,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, price) IS NULL AS is_current
FROM s
