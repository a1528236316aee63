-- Consecutive event-type pairs within sessions and each pair's share.
WITH o AS (
  SELECT user_session, event_type AS to_type,
    lag(event_type) OVER (PARTITION BY user_session ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST) AS from_type,
    row_number() OVER (PARTITION BY user_session ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST) AS rn
  FROM shop_events WHERE user_session <> '' AND event_time IS NOT NULL
), c AS (SELECT from_type, to_type, count(*) AS n FROM o WHERE rn > 1 GROUP BY 1, 2)
SELECT *, n / sum(n) OVER (PARTITION BY from_type) AS share FROM c
