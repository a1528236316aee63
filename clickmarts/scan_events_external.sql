-- Landed events read back from CSV, typed: empty text reads as NULL.
SELECT event_time, nullif(event_type, '') AS event_type, product_id, category_id, nullif(category_code, '') AS category_code,
  nullif(brand, '') AS brand, price, user_id, nullif(user_session, '') AS user_session FROM shop_events
