-- Carts without a purchase or removal within 24 hours, at least 24 hours before the last event.
WITH carts AS (
  SELECT DISTINCT user_id, product_id, event_time AS cart_time FROM shop_events
  WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, product_id, cart_time FROM carts c
WHERE cart_time <= (SELECT max(event_time) FROM shop_events) - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
    AND event_type IN ('purchase', 'remove_from_cart') AND event_time BETWEEN cart_time AND cart_time + INTERVAL 24 HOUR)
