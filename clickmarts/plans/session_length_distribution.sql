-- Valid sessions with a time by length bucket, with each bucket's share.
WITH s AS (
  SELECT user_session, CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS d
  FROM shop_events WHERE user_session <> '' GROUP BY user_session
), b AS (
  SELECT CASE WHEN d <= 0 THEN 0 WHEN d <= 60 THEN 1 WHEN d <= 300 THEN 61 WHEN d <= 900 THEN 301
              WHEN d <= 1800 THEN 901 WHEN d <= 3600 THEN 1801 WHEN d <= 7200 THEN 3601 ELSE 7201 END AS min_seconds
  FROM s WHERE d IS NOT NULL
)
SELECT CAST(min_seconds AS BIGINT) AS min_seconds, count(*) AS n_sessions, count(*) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY min_seconds
