-- Every (session, user) pair with its latest time and newest-first event types.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''),
s AS (SELECT DISTINCT user_session, user_id FROM e)
SELECT s.user_session, s.user_id, max(e.event_time) AS latest_event_time,
       list(e.event_type ORDER BY e.event_time DESC NULLS LAST, e.event_type DESC NULLS LAST) AS recent_event_types
FROM e JOIN s ON e.user_session = s.user_session
GROUP BY s.user_session, s.user_id
