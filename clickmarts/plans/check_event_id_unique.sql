-- Surrogate ids of the event fact that occur more than once.
WITH numbered AS (
  SELECT user_session, event_time,
         row_number() OVER (ORDER BY event_time ASC NULLS FIRST, user_session ASC NULLS FIRST,
                                     event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS row_id
  FROM shop_events WHERE user_session <> ''
), ids AS (
  SELECT md5(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CAST(row_id AS VARCHAR) || user_session) AS event_id
  FROM numbered
)
SELECT event_id AS value, count(*) AS n_records FROM ids WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
