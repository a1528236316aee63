-- Distinct valid sessions per user.
SELECT user_id, count(DISTINCT user_session) AS total_sessions FROM shop_events WHERE user_session <> '' GROUP BY user_id
