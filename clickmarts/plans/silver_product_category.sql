-- Distinct categories with first and middle segments of the category path.
SELECT DISTINCT category_id,
  CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
       THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category,
  CASE WHEN length(category_code) - length(replace(category_code, '.', '')) = 2
       THEN split_part(category_code, '.', 2) ELSE 'Unknown' END AS product_sub_category
FROM shop_events
