-- Fact rows whose surrogate id is NULL (exactly those without a time).
SELECT CAST(NULL AS VARCHAR) AS event_id, user_session, event_time, event_type, product_id
FROM shop_events WHERE user_session <> '' AND event_time IS NULL
