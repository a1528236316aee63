-- Valid events numbered by time, session, type, product (NULLs first).
SELECT user_session, event_time, event_type, product_id,
  row_number() OVER (ORDER BY event_time ASC NULLS FIRST, user_session ASC NULLS FIRST, event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS row_id
FROM shop_events WHERE user_session <> ''
