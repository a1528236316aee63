-- Per month of a session's first event: carted sessions and those never purchased.
WITH s AS (
  SELECT user_session, min(event_time) AS t,
    bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS purchased
  FROM shop_events WHERE user_session <> '' GROUP BY user_session
)
SELECT strftime(t AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS carted_sessions,
  count(*) FILTER (WHERE NOT coalesce(purchased, false)) AS abandoned_sessions,
  count(*) FILTER (WHERE NOT coalesce(purchased, false)) / count(*) AS abandonment_rate
FROM s WHERE t IS NOT NULL AND carted GROUP BY 1
