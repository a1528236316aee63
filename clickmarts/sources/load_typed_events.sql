-- Raw text rows whose every present field parses, typed.
WITH t AS (
  SELECT file_name, line_no,
    nullif(event_time, '') AS et, nullif(event_type, '') AS event_type, nullif(product_id, '') AS pid,
    nullif(category_id, '') AS cid, nullif(category_code, '') AS category_code, nullif(brand, '') AS brand,
    nullif(price, '') AS pr, nullif(user_id, '') AS uid, nullif(user_session, '') AS user_session
  FROM event_text_rows
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
         THEN try_strptime(substr(et, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time,
    CASE WHEN regexp_full_match(pid, '-?[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(cid, '-?[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS category_id,
    CASE WHEN regexp_full_match(pr, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(pr AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(uid, '-?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS user_id
  FROM t
)
SELECT file_name, line_no, timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM p
WHERE (et IS NULL OR event_time IS NOT NULL) AND (pid IS NULL OR product_id IS NOT NULL)
  AND (cid IS NULL OR category_id IS NOT NULL) AND (pr IS NULL OR price IS NOT NULL)
  AND (uid IS NULL OR user_id IS NOT NULL)
