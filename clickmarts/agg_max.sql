-- Latest event time per (session, user) pair.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''), s AS (SELECT DISTINCT user_session, user_id FROM e)
SELECT s.user_session, s.user_id, max(e.event_time) AS latest_event_time FROM e JOIN s USING (user_session) GROUP BY 1, 2
