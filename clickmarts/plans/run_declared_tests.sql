-- Failures of the declared unique and not-null tests.
WITH numbered AS (
  SELECT user_session, event_time,
         row_number() OVER (ORDER BY event_time ASC NULLS FIRST, user_session ASC NULLS FIRST,
                                     event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS row_id
  FROM shop_events WHERE user_session <> ''
), ids AS (
  SELECT md5(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CAST(row_id AS VARCHAR) || user_session) AS v
  FROM numbered
), first_model AS (SELECT 1 AS v UNION ALL SELECT NULL),
second_model AS (SELECT v FROM first_model WHERE v = 1),
t AS (
  SELECT 'silver_events' AS model, 'event_id' AS column_name, 'unique' AS test,
         (SELECT count(*) FROM (SELECT v FROM ids WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'silver_events', 'event_id', 'not_null', (SELECT count(*) FROM ids WHERE v IS NULL)
  UNION ALL SELECT 'example_first_model', 'id', 'unique',
         (SELECT count(*) FROM (SELECT v FROM first_model WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1))
  UNION ALL SELECT 'example_first_model', 'id', 'not_null', (SELECT count(*) FROM first_model WHERE v IS NULL)
  UNION ALL SELECT 'example_second_model', 'id', 'unique',
         (SELECT count(*) FROM (SELECT v FROM second_model WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1))
  UNION ALL SELECT 'example_second_model', 'id', 'not_null', (SELECT count(*) FROM second_model WHERE v IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
