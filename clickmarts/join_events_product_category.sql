-- Valid events through both dimensions.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''), p AS (SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events), c AS (SELECT DISTINCT category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) = 2
         THEN split_part(category_code, '.', 2) ELSE 'Unknown' END AS product_sub_category
  FROM shop_events)
SELECT p.category_id, e.product_id, e.user_session, e.event_time, e.event_type, p.product_name, p.brand, p.price,
  c.product_category, c.product_sub_category
FROM e JOIN p ON e.product_id = p.product_id JOIN c ON p.category_id = c.category_id
