-- The four fact columns of every raw row.
SELECT user_session, event_time, event_type, product_id FROM shop_events
