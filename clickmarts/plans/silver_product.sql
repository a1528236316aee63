-- Distinct product variants with the leaf of a one- or two-dot category path.
SELECT DISTINCT product_id, category_id,
  CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
       THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
  coalesce(brand, 'Unknown') AS brand,
  price
FROM shop_events
