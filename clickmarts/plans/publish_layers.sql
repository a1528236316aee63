-- Row counts of every relation one publishing run stores.
WITH v AS (SELECT * FROM shop_events WHERE user_session <> ''),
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
         THEN split_part(category_code, '.', 1) ELSE 'Unknown' END AS product_category,
    CASE WHEN length(category_code) - length(replace(category_code, '.', '')) = 2
         THEN split_part(category_code, '.', 2) ELSE 'Unknown' END AS product_sub_category
  FROM shop_events
),
s AS (SELECT DISTINCT user_session, user_id FROM v),
n AS (
  SELECT
    (SELECT count(*) FROM v) AS events,
    (SELECT count(*) FROM p) AS products,
    (SELECT count(*) FROM c) AS categories,
    (SELECT count(*) FROM s) AS sessions,
    (SELECT count(DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE))
       + max(CASE WHEN event_time IS NULL THEN 1 ELSE 0 END) FROM v) AS dates,
    (SELECT count(DISTINCT p.brand) FROM v JOIN p ON v.product_id = p.product_id) AS brands,
    (SELECT count(DISTINCT p.product_name) FROM v JOIN p ON v.product_id = p.product_id) AS names,
    (SELECT count(DISTINCT c.product_category) FROM v JOIN p ON v.product_id = p.product_id
       JOIN c ON p.category_id = c.category_id) AS tops,
    (SELECT count(*) FROM (SELECT DISTINCT user_id FROM s)) AS users
)
SELECT 'silver' AS layer, 'silver_events' AS table_name, events AS row_count FROM n
UNION ALL SELECT 'silver', 'silver_product', products FROM n
UNION ALL SELECT 'silver', 'silver_product_category', categories FROM n
UNION ALL SELECT 'silver', 'silver_user_session', sessions FROM n
UNION ALL SELECT 'staging', 'staging_events', events FROM n
UNION ALL SELECT 'staging', 'staging_product', products FROM n
UNION ALL SELECT 'staging', 'staging_product_category', categories FROM n
UNION ALL SELECT 'staging', 'staging_user_session', sessions FROM n
UNION ALL SELECT 'gold', 'gold_high_traffic_days', least(dates, 10) FROM n
UNION ALL SELECT 'gold', 'gold_most_popular_brand', least(brands, 1) FROM n
UNION ALL SELECT 'gold', 'gold_most_popular_product', least(names, 1) FROM n
UNION ALL SELECT 'gold', 'gold_most_popular_category', least(tops, 1) FROM n
UNION ALL SELECT 'gold', 'gold_most_recent_users', least(sessions, 10) FROM n
UNION ALL SELECT 'gold', 'gold_sessions_per_user', users FROM n
