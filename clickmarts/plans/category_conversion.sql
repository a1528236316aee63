-- Per top-level category: valid views, carts, purchases and conversion ratios.
WITH c AS (
  SELECT split_part(category_code, '.', 1) AS top_category,
    count(*) FILTER (WHERE event_type = 'view') AS n_views,
    count(*) FILTER (WHERE event_type = 'cart') AS n_carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
  FROM shop_events WHERE user_session <> '' GROUP BY 1
)
SELECT *, CASE WHEN n_views > 0 THEN n_purchases / n_views END AS purchases_per_view,
  CASE WHEN n_carts > 0 THEN n_purchases / n_carts END AS purchases_per_cart FROM c
