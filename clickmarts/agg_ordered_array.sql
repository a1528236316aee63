-- Each valid session's event types, newest first.
SELECT user_session, list(event_type ORDER BY event_time DESC NULLS LAST, event_type DESC NULLS LAST) AS event_types
FROM shop_events WHERE user_session <> '' GROUP BY user_session
