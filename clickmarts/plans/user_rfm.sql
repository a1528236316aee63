-- Recency, frequency and exact purchase value per purchasing user.
WITH t AS (SELECT max(event_time) AS t FROM shop_events)
SELECT user_id, max(event_time) AS last_purchase_time,
  CAST(floor((epoch_us((SELECT t FROM t)) - epoch_us(max(event_time))) / 86400000000) AS BIGINT) AS recency_days,
  count(*) AS n_purchases, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS purchase_value
FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
