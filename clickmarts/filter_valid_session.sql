-- Raw rows with a session neither NULL nor ''.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM shop_events WHERE user_session <> ''
