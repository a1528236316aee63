-- Per delivered file: rows, distinct rows over all columns, and extra copies.
WITH d AS (SELECT source_file, count(*) AS n FROM shop_events GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, source_file)
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n) AS BIGINT) - count(*) AS n_extra_copies
FROM d GROUP BY source_file
