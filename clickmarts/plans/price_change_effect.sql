-- Views and purchases in the 14 days on each side of every price change.
WITH prices AS (
  SELECT product_id, event_time, min(price) AS price FROM shop_events
  WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
),
linked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS old_price FROM prices),
changes AS (SELECT product_id, event_time AS changed_at, old_price, price AS new_price FROM linked WHERE old_price <> price)
SELECT c.product_id, changed_at, old_price, new_price,
  count(*) FILTER (event_type = 'view' AND event_time < changed_at) AS views_before,
  count(*) FILTER (event_type = 'purchase' AND event_time < changed_at) AS purchases_before,
  count(*) FILTER (event_type = 'view' AND event_time >= changed_at) AS views_after,
  count(*) FILTER (event_type = 'purchase' AND event_time >= changed_at) AS purchases_after
FROM changes c LEFT JOIN shop_events e
  ON e.product_id = c.product_id AND event_time >= changed_at - INTERVAL 336 HOUR AND event_time < changed_at + INTERVAL 336 HOUR
GROUP BY ALL
