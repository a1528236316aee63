-- The ten UTC dates with most valid events (earlier date on ties, NULL last).
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(event_time) AS total_events
FROM shop_events WHERE user_session <> ''
GROUP BY 1
ORDER BY total_events DESC, event_date ASC NULLS LAST
LIMIT 10
