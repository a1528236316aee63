-- Sessions by number of distinct carted products, with the pairs in their baskets.
WITH baskets AS (
  SELECT user_session, count(DISTINCT product_id) AS basket_size
  FROM shop_events WHERE event_type = 'cart' AND product_id IS NOT NULL AND user_session <> ''
  GROUP BY user_session
)
SELECT basket_size, count(*) AS n_sessions, CAST(count(*) * basket_size * (basket_size - 1) // 2 AS BIGINT) AS n_pairs
FROM baskets GROUP BY basket_size
