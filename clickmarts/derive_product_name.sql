-- Distinct codes with their leaf.
SELECT DISTINCT category_code, CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2) THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name FROM shop_events
