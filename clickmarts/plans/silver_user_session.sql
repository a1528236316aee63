-- Distinct (session, user) pairs among rows with a usable session.
SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_session <> ''
