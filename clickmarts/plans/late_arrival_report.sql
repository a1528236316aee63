-- Per delivered file: rows timed outside the month the file is named for.
WITH f AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, '([0-9]{4}-[A-Za-z]{3})', 1) || '-01', '%Y-%b-%d') AS TIMESTAMP) AS m
  FROM shop_events
)
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE event_time AT TIME ZONE 'UTC' < m) AS n_late,
  count(*) FILTER (WHERE event_time AT TIME ZONE 'UTC' >= m + INTERVAL 1 MONTH) AS n_early,
  count(*) FILTER (WHERE event_time IS NULL) AS n_null_time,
  min(event_time) FILTER (WHERE event_time AT TIME ZONE 'UTC' < m) AS earliest_late
FROM f GROUP BY source_file
