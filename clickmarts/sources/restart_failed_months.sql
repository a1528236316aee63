-- Accepted target files with no successful run.
WITH r AS (
  SELECT run_id, state,
    strftime(date_trunc('month', logical_date AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y-%b') || '.csv' AS target_file,
    date_trunc('month', logical_date AT TIME ZONE 'UTC') - INTERVAL 1 MONTH <= TIMESTAMP '2026-04-01' AS accepted
  FROM dag_runs
)
SELECT target_file, count(*) AS attempts, max(run_id) AS last_run_id, arg_max(state, run_id) AS last_state
FROM r WHERE accepted GROUP BY target_file
HAVING count(*) FILTER (WHERE state = 'success') = 0
