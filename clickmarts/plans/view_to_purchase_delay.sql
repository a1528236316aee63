-- First purchases of each user and product by whole days since the first view.
WITH pairs AS (
  SELECT min(event_time) FILTER (event_type = 'purchase') AS bought,
         min(event_time) FILTER (event_type = 'view') AS viewed
  FROM shop_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY user_id, product_id
), delays AS (
  SELECT CASE WHEN viewed <= bought THEN (epoch_us(bought) - epoch_us(viewed)) // 86400000000 END AS delay_days,
         count(*) AS n_first_purchases
  FROM pairs WHERE bought IS NOT NULL
  GROUP BY 1
)
SELECT delay_days, n_first_purchases,
       CASE WHEN delay_days IS NOT NULL THEN
         (SELECT sum(e.n_first_purchases) FROM delays e WHERE e.delay_days <= d.delay_days)
         / (SELECT sum(n_first_purchases) FROM delays WHERE delay_days IS NOT NULL) END AS cumulative_share
FROM delays d
