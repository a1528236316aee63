-- Distinct codes with their first level.
SELECT DISTINCT category_code, CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2) THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category FROM shop_events
