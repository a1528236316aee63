-- Each user's distinct valid sessions beside the mean over all users.
WITH u AS (
  SELECT user_id, count(DISTINCT user_session) AS total_sessions
  FROM shop_events WHERE user_session <> '' GROUP BY user_id
)
SELECT user_id, total_sessions, avg(total_sessions) OVER () AS avg_sessions_per_user FROM u
