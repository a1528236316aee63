-- Views per product over one-hour windows starting every quarter hour.
WITH v AS (
  SELECT product_id, event_time AT TIME ZONE 'UTC' AS t FROM shop_events
  WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL
), w AS (
  SELECT product_id, time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 15 MINUTE * k AS ws
  FROM v, range(0, 4) AS r(k)
)
SELECT timezone('UTC', ws) AS window_start, product_id, count(*) AS n_views FROM w GROUP BY 1, 2
