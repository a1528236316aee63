-- Stored rows per delivery month when every month is landed.
SELECT regexp_replace(source_file, '\.csv$', '') AS source_month, count(*) AS row_count
FROM shop_events GROUP BY 1
