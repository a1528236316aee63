-- Rows delivered in the file of the month before the run date 2026-02-01.
SELECT * FROM shop_events WHERE source_file = '2026-Jan.csv'
