-- Product ids with several product variants.
WITH p AS (SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events)
SELECT product_id AS value, count(*) AS n_records FROM p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
