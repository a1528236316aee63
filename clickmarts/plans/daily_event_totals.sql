-- Valid events per UTC date, NULL times left out, ranked by count then date.
WITH d AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS total_events
  FROM shop_events WHERE user_session <> '' AND event_time IS NOT NULL
  GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY total_events DESC, event_date ASC) AS rank FROM d
