-- Every brand of the joined product variants, ranked by purchases then brand.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''),
p AS (
  SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events
),
m AS (
  SELECT p.brand,
    count(*) FILTER (WHERE e.event_type = 'cart') AS total_carted,
    count(*) FILTER (WHERE e.event_type = 'view') AS total_views,
    count(*) FILTER (WHERE e.event_type = 'purchase') AS total_purchases,
    CAST(sum(CAST(p.price AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
  FROM e JOIN p ON e.product_id = p.product_id
  GROUP BY p.brand
)
SELECT *, row_number() OVER (ORDER BY total_purchases DESC, brand ASC NULLS FIRST) AS rank FROM m
