-- Distinct event times with their UTC day.
SELECT DISTINCT event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM shop_events
