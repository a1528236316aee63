-- Every subtotal of sales by month, category and brand.
WITH named AS (
  SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
              THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category,
         coalesce(brand, 'Unknown') AS brand, event_type, user_id,
         CASE WHEN isnan(price) THEN NULL ELSE price::DECIMAL(18, 2) END AS price
  FROM shop_events
  WHERE event_time IS NOT NULL
)
SELECT month, product_category, brand,
       count(*) FILTER (event_type = 'view') AS n_views,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS n_buyers,
       (sum(price) FILTER (event_type = 'purchase'))::DOUBLE AS purchase_value
FROM named
GROUP BY CUBE (month, product_category, brand)
-- Without events there is no grand total either.
HAVING count(*) > 0
