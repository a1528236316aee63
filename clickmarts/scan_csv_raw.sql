-- Raw text rows read back from CSV: empty text reads as NULL.
SELECT nullif(event_time, '') AS event_time, nullif(event_type, '') AS event_type, nullif(product_id, '') AS product_id, nullif(category_id, '') AS category_id, nullif(category_code, '') AS category_code, nullif(brand, '') AS brand, nullif(price, '') AS price, nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session FROM event_text_rows
