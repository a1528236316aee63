-- The ten product names with most purchases, then revenue.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''),
p AS (
  SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events
),
m AS (
  SELECT p.product_name,
    count(*) FILTER (WHERE e.event_type = 'purchase') AS total_purchases,
    CAST(sum(CAST(p.price AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
  FROM e JOIN p ON e.product_id = p.product_id
  GROUP BY p.product_name
)
SELECT * FROM m ORDER BY total_purchases DESC, total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
