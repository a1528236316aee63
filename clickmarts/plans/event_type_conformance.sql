-- Rows per event type value outside the four known types; NULL is a value.
SELECT event_type, count(*) AS n_rows FROM shop_events
WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')
GROUP BY event_type
