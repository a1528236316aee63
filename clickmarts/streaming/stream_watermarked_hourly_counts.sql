-- Hours emitted when the whole table arrives as one batch: every hour whose end
-- is at or before the watermark, the latest event time minus two hours.
WITH t AS (SELECT event_time AT TIME ZONE 'UTC' AS t, event_type FROM shop_events WHERE event_time IS NOT NULL),
h AS (SELECT date_trunc('hour', t) AS s, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
      FROM t GROUP BY 1)
SELECT timezone('UTC', s) AS window_start, timezone('UTC', s + INTERVAL 1 HOUR) AS window_end, n_events, n_purchases
FROM h WHERE s + INTERVAL 1 HOUR <= (SELECT max(t) FROM t) - INTERVAL 2 HOUR
