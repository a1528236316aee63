-- Cohorts by month of first activity and the share active in each later month.
WITH a AS (
  SELECT DISTINCT user_id, year(event_time AT TIME ZONE 'UTC') * 12 + month(event_time AT TIME ZONE 'UTC') - 1 AS m
  FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (SELECT user_id, min(m) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
act AS (SELECT c.cohort, a.m - c.cohort AS months_since, count(*) AS active_users FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', CAST(floor(act.cohort / 12) AS INTEGER), CAST(act.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
  CAST(months_since AS INTEGER) AS months_since, cohort_size, active_users, active_users / cohort_size AS retention
FROM act JOIN s USING (cohort)
