-- Landed rows with a NULL brand read as 'Unknown'.
SELECT event_time, event_type, product_id, category_id, category_code, coalesce(brand, 'Unknown') AS brand,
  price, user_id, user_session, source_file FROM shop_events
