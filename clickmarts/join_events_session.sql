-- Every user of a valid session beside the session's events by type.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''), s AS (SELECT DISTINCT user_session, user_id FROM e),
c AS (SELECT user_session, event_type, count(*) AS n_events FROM e GROUP BY user_session, event_type)
SELECT s.user_session, s.user_id, c.event_type, c.n_events FROM s JOIN c ON s.user_session = c.user_session
