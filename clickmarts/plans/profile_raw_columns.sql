-- Profile of the nine raw text fields: counts, distinct values (NULL as one),
-- lengths, NULL, NaN-looking and empty values.
SELECT 'event_time' AS column_name,
  count(*) AS total_count,
  count(DISTINCT event_time) + CASE WHEN count(*) FILTER (WHERE event_time IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(event_time)) AS INTEGER) AS min_length,
  CAST(max(length(event_time)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE event_time IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(event_time, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE event_time = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'event_type' AS column_name,
  count(*) AS total_count,
  count(DISTINCT event_type) + CASE WHEN count(*) FILTER (WHERE event_type IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(event_type)) AS INTEGER) AS min_length,
  CAST(max(length(event_type)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE event_type IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(event_type, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE event_type = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'product_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT product_id) + CASE WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT product_id) + CASE WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(product_id)) AS INTEGER) AS min_length,
  CAST(max(length(product_id)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE product_id IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(product_id, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE product_id = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'category_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT category_id) + CASE WHEN count(*) FILTER (WHERE category_id IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT category_id) + CASE WHEN count(*) FILTER (WHERE category_id IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(category_id)) AS INTEGER) AS min_length,
  CAST(max(length(category_id)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE category_id IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(category_id, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE category_id = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'category_code' AS column_name,
  count(*) AS total_count,
  count(DISTINCT category_code) + CASE WHEN count(*) FILTER (WHERE category_code IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(category_code)) AS INTEGER) AS min_length,
  CAST(max(length(category_code)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE category_code IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(category_code, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE category_code = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'brand' AS column_name,
  count(*) AS total_count,
  count(DISTINCT brand) + CASE WHEN count(*) FILTER (WHERE brand IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(brand)) AS INTEGER) AS min_length,
  CAST(max(length(brand)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE brand IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(brand, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE brand = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'price' AS column_name,
  count(*) AS total_count,
  count(DISTINCT price) + CASE WHEN count(*) FILTER (WHERE price IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(price)) AS INTEGER) AS min_length,
  CAST(max(length(price)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE price IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(price, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE price = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'user_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT user_id) + CASE WHEN count(*) FILTER (WHERE user_id IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT user_id) + CASE WHEN count(*) FILTER (WHERE user_id IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(user_id)) AS INTEGER) AS min_length,
  CAST(max(length(user_id)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE user_id IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(user_id, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE user_id = '') AS empty_count
FROM event_text_rows
UNION ALL
SELECT 'user_session' AS column_name,
  count(*) AS total_count,
  count(DISTINCT user_session) + CASE WHEN count(*) FILTER (WHERE user_session IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(user_session)) AS INTEGER) AS min_length,
  CAST(max(length(user_session)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE user_session IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(user_session, '^\s*[nN][aA][nN]\s*$')) AS nan_count,
  count(*) FILTER (WHERE user_session = '') AS empty_count
FROM event_text_rows
