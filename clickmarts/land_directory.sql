-- Lines per source file of the gathered export tree.
SELECT file_name, count(*) AS n_rows FROM event_text_rows GROUP BY file_name
