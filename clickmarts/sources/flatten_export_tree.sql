-- One row per export file: its path, base name and number of data lines.
SELECT file_name, regexp_extract(file_name, '[^/]*$') AS base_name, count(*) AS n_rows
FROM event_text_rows GROUP BY file_name
