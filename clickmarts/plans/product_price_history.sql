-- Every (product, price) with first and last time seen and its event count.
SELECT product_id, price, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS n_events
FROM shop_events WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
