-- Per UTC date: purchase rows, distinct buyers and exact purchase value.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n_purchases,
  count(DISTINCT user_id) AS n_buyers, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS purchase_value
FROM shop_events WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1
