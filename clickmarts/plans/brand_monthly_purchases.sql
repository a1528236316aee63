-- Purchases per (UTC month, brand) and the brand's share of the month.
WITH c AS (
  SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month, coalesce(brand, 'Unknown') AS brand,
         count(*) AS n_purchases
  FROM shop_events WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT *, n_purchases / sum(n_purchases) OVER (PARTITION BY month) AS share FROM c
