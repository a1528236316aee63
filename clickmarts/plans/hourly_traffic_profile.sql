-- Events, purchases and distinct users by UTC ISO weekday and hour.
SELECT CAST(isodow(event_time AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
  CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
  count(DISTINCT user_id) AS n_users
FROM shop_events WHERE event_time IS NOT NULL GROUP BY 1, 2
