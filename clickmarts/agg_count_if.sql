-- Cart, view and purchase counts of valid events per product.
SELECT product_id, count(*) FILTER (WHERE event_type = 'cart') AS n_cart, count(*) FILTER (WHERE event_type = 'view') AS n_view,
  count(*) FILTER (WHERE event_type = 'purchase') AS n_purchase
FROM shop_events WHERE user_session <> '' AND product_id IS NOT NULL GROUP BY product_id
