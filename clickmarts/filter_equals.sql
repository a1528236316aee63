-- Rows whose event type is exactly 'purchase'.
SELECT * FROM shop_events WHERE event_type = 'purchase'
