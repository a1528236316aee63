-- Event fact numbered by time, session, type and product (NULLs first), with
-- the MD5 surrogate id of UTC time text, row number and session.
WITH numbered AS (
  SELECT user_session, event_time, event_type, product_id,
         row_number() OVER (ORDER BY event_time ASC NULLS FIRST, user_session ASC NULLS FIRST,
                                     event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS row_id
  FROM shop_events WHERE user_session <> ''
)
SELECT md5(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CAST(row_id AS VARCHAR) || user_session) AS event_id,
       user_session, event_time, event_type, product_id
FROM numbered
