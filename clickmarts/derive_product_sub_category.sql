-- Distinct codes with their middle level.
SELECT DISTINCT category_code, CASE WHEN length(category_code) - length(replace(category_code, '.', '')) = 2 THEN split_part(category_code, '.', 2) ELSE 'Unknown' END AS product_sub_category FROM shop_events
