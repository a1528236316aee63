-- Raw text rows with at least one present field that does not parse.
WITH t AS (
  SELECT file_name, line_no, nullif(event_time, '') AS et, nullif(product_id, '') AS pid,
    nullif(category_id, '') AS cid, nullif(price, '') AS pr, nullif(user_id, '') AS uid
  FROM event_text_rows
), b AS (
  SELECT file_name, line_no, list_filter([
    CASE WHEN et IS NOT NULL AND NOT (regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
         AND try_strptime(substr(et, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'event_time' END,
    CASE WHEN pid IS NOT NULL AND NOT (regexp_full_match(pid, '-?[0-9]+') AND TRY_CAST(pid AS BIGINT) IS NOT NULL) THEN 'product_id' END,
    CASE WHEN cid IS NOT NULL AND NOT (regexp_full_match(cid, '-?[0-9]+') AND TRY_CAST(cid AS BIGINT) IS NOT NULL) THEN 'category_id' END,
    CASE WHEN pr IS NOT NULL AND NOT regexp_full_match(pr, '-?[0-9]+(\.[0-9]+)?') THEN 'price' END,
    CASE WHEN uid IS NOT NULL AND NOT (regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL) THEN 'user_id' END
  ], lambda x: x IS NOT NULL) AS bad_columns
  FROM t
)
SELECT * FROM b WHERE len(bad_columns) > 0
