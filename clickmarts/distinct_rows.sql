-- Distinct (product, category, brand, price).
SELECT DISTINCT product_id, category_id, brand, price FROM shop_events
