-- Exact price sum of valid events per product.
SELECT product_id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS total_price FROM shop_events WHERE user_session <> '' GROUP BY product_id
