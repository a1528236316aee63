-- Valid events joined to every product variant of their id.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''), p AS (SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events)
SELECT e.product_id, e.user_session, e.event_time, e.event_type, p.category_id, p.product_name, p.brand, p.price
FROM e JOIN p ON e.product_id = p.product_id
