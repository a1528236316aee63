-- Days between consecutive purchase dates per user.
WITH days AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (SELECT user_id, day, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM days)
SELECT user_id, count(gap) AS n_intervals, avg(gap) AS mean_days, CAST(median(gap) AS DOUBLE) AS median_days, max(day) AS last_purchase_date
FROM gaps GROUP BY user_id HAVING count(gap) > 0
