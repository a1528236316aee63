-- Every top-level category through both dimensions, ranked by purchases, revenue, name.
WITH e AS (SELECT * FROM shop_events WHERE user_session <> ''),
p AS (
  SELECT DISTINCT product_id, category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN string_split(category_code, '.')[-1] ELSE 'Unknown' END AS product_name,
    coalesce(brand, 'Unknown') AS brand, price
  FROM shop_events
),
c AS (
  SELECT DISTINCT category_id,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) IN (1, 2)
         THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category
  , CASE WHEN length(category_code) - length(replace(category_code, '.', '')) = 2
         THEN split_part(category_code, '.', 2) ELSE 'Unknown' END AS product_sub_category
  FROM shop_events
),
m AS (
  SELECT c.product_category,
    count(*) FILTER (WHERE e.event_type = 'purchase') AS total_purchases,
    CAST(sum(CAST(p.price AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
  FROM e JOIN p ON e.product_id = p.product_id JOIN c ON p.category_id = c.category_id
  GROUP BY c.product_category
)
SELECT *, row_number() OVER (ORDER BY total_purchases DESC, total_revenue DESC NULLS LAST, product_category ASC NULLS FIRST) AS rank FROM m
