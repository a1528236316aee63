-- Per run: the export file of the month before its logical date, and the guard.
SELECT run_id, logical_date,
  strftime(date_trunc('month', logical_date AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y-%b') || '.csv' AS target_file,
  date_trunc('month', logical_date AT TIME ZONE 'UTC') - INTERVAL 1 MONTH <= TIMESTAMP '2026-04-01' AS accepted
FROM dag_runs
