-- Rows of one user and of all others in each delivered month.
SELECT replace(source_file, '.csv', '') AS source_month,
  count(*) FILTER (user_id = 509999999) AS erased_rows, count(*) FILTER (user_id IS DISTINCT FROM 509999999) AS kept_rows
FROM shop_events GROUP BY ALL
