-- Users connected through shared sessions, by transitive reachability.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_id IS NOT NULL AND user_session <> ''
), shared AS (
  SELECT user_session FROM pairs GROUP BY user_session HAVING count(*) >= 2
), e AS (
  SELECT a.user_id AS u, b.user_id AS v FROM pairs a JOIN pairs b USING (user_session)
  WHERE user_session IN (SELECT user_session FROM shared)
), reach(u, v) AS (
  SELECT u, v FROM e
  UNION
  SELECT r.u, e.v FROM reach r JOIN e ON r.v = e.u
), g AS (
  SELECT u AS user_id, min(v) AS group_id, count(*) AS group_size FROM reach GROUP BY u
)
SELECT user_id, group_id, group_size FROM g WHERE group_size >= 2
