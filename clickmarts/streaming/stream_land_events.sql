-- Stored rows per delivery month once the whole stream has arrived.
SELECT regexp_replace(source_file, '\.csv$', '') AS source_month, count(*) AS row_count
FROM shop_events GROUP BY 1
