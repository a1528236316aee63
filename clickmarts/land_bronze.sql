-- Stored rows of the month a run on 2026-02-01 lands.
SELECT '2026-Jan' AS source_month, count(*) AS row_count FROM shop_events WHERE source_file = '2026-Jan.csv'
