-- The merged per-session rollup equals the one-pass session summary.
SELECT user_session, count(DISTINCT user_id) AS n_users,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
  count(*) AS n_events,
  count(*) FILTER (WHERE event_type = 'view') AS n_views,
  count(*) FILTER (WHERE event_type = 'cart') AS n_carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
  count(DISTINCT product_id) AS n_products
FROM shop_events WHERE user_session <> '' GROUP BY user_session
