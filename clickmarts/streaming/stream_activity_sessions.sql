-- Per user, runs of events at most thirty minutes apart; equal times are
-- collapsed first so the ordering has no ties.
WITH t AS (
  SELECT user_id, event_time, count(*) AS n FROM shop_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id, event_time
), e AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM t
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
  FROM e
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(sum(n) AS BIGINT) AS n_events
FROM s GROUP BY user_id, sid
