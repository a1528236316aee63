-- Events and purchases per UTC date, NULL times left out.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n_events,
  count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM shop_events WHERE event_time IS NOT NULL GROUP BY 1
