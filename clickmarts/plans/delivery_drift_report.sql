-- Distance between the value shares of consecutive monthly files, per column.
WITH long AS (
  SELECT source_file, column_name, v
  FROM (SELECT source_file, event_type, CAST(product_id AS VARCHAR) AS product_id, CAST(category_id AS VARCHAR) AS category_id,
               category_code, brand, CAST(price AS VARCHAR) AS price, CAST(user_id AS VARCHAR) AS user_id FROM shop_events)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (event_type, product_id, category_id, category_code, brand, price, user_id))
),
files AS (
  SELECT source_file, count(*) AS total, lag(source_file) OVER (ORDER BY strptime(regexp_extract(source_file, '[0-9]{4}-[A-Za-z]{3}'), '%Y-%b')) AS previous_file
  FROM shop_events GROUP BY source_file
),
shares AS (SELECT source_file, column_name, v, count(*) / any_value(total) AS share FROM long JOIN files USING (source_file) GROUP BY ALL),
pairs AS (SELECT f.source_file, f.previous_file, s.column_name, s.v, s.share, 0.0::DOUBLE AS before FROM files f JOIN shares s ON s.source_file = f.source_file
          UNION ALL
          SELECT f.source_file, f.previous_file, s.column_name, s.v, 0.0, s.share FROM files f JOIN shares s ON s.source_file = f.previous_file),
moved AS (SELECT source_file, previous_file, column_name, v, sum(share) AS share, sum(before) AS before FROM pairs WHERE previous_file IS NOT NULL GROUP BY ALL)
SELECT source_file, column_name, previous_file, sum(abs(share - before)) / 2 AS drift, count(*) FILTER (WHERE before = 0) AS n_new_values
FROM moved GROUP BY ALL
