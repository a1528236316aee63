-- Sessions that kept to a brand they viewed, left it, or were won by it.
WITH viewed AS (SELECT DISTINCT user_session AS s, coalesce(brand, 'Unknown') AS b FROM shop_events WHERE user_session <> '' AND event_type = 'view'),
bought AS (SELECT DISTINCT user_session AS s, coalesce(brand, 'Unknown') AS b FROM shop_events WHERE user_session <> '' AND event_type = 'purchase'),
flags AS (
  SELECT b, (s, b) IN (FROM viewed) AS v, (s, b) IN (FROM bought) AS p, s IN (SELECT s FROM viewed) AS any_v, s IN (SELECT s FROM bought) AS any_p
  FROM (FROM viewed UNION FROM bought)
),
counts AS (
  SELECT b AS brand, count(*) FILTER (WHERE v) AS viewed_sessions, count(*) FILTER (WHERE v AND p) AS kept_sessions,
    count(*) FILTER (WHERE v AND NOT p AND any_p) AS switched_sessions, count(*) FILTER (WHERE p AND NOT v AND any_v) AS won_sessions
  FROM flags GROUP BY b
)
SELECT *, switched_sessions / nullif(kept_sessions + switched_sessions, 0) AS switch_rate FROM counts
