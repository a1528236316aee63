-- Valid events with a time per UTC date.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(event_time) AS total_events
FROM shop_events WHERE user_session <> '' GROUP BY 1
