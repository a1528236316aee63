-- Per UTC date: sessions that viewed, carted, purchased, and view-to-purchase share.
WITH d AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS sessions_with_view,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS sessions_with_cart,
    count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS sessions_with_purchase
  FROM shop_events WHERE user_session <> '' AND event_time IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN sessions_with_view > 0 THEN sessions_with_purchase / sessions_with_view END AS view_to_purchase FROM d
