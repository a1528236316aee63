-- Profile of every landed column, each value as its text form.
SELECT 'event_time' AS column_name,
  count(*) AS total_count,
  count(DISTINCT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) + CASE WHEN count(*) FILTER (WHERE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'))) AS INTEGER) AS min_length,
  CAST(max(length(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'))) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) = 'nan') AS nan_count,
  count(*) FILTER (WHERE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'event_type' AS column_name,
  count(*) AS total_count,
  count(DISTINCT event_type) + CASE WHEN count(*) FILTER (WHERE event_type IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(event_type)) AS INTEGER) AS min_length,
  CAST(max(length(event_type)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE event_type IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(event_type) = 'nan') AS nan_count,
  count(*) FILTER (WHERE event_type = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'product_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT CAST(product_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(product_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT CAST(product_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(product_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(CAST(product_id AS VARCHAR))) AS INTEGER) AS min_length,
  CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE CAST(product_id AS VARCHAR) IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(CAST(product_id AS VARCHAR)) = 'nan') AS nan_count,
  count(*) FILTER (WHERE CAST(product_id AS VARCHAR) = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'category_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT CAST(category_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(category_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT CAST(category_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(category_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(CAST(category_id AS VARCHAR))) AS INTEGER) AS min_length,
  CAST(max(length(CAST(category_id AS VARCHAR))) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE CAST(category_id AS VARCHAR) IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(CAST(category_id AS VARCHAR)) = 'nan') AS nan_count,
  count(*) FILTER (WHERE CAST(category_id AS VARCHAR) = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'category_code' AS column_name,
  count(*) AS total_count,
  count(DISTINCT category_code) + CASE WHEN count(*) FILTER (WHERE category_code IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(category_code)) AS INTEGER) AS min_length,
  CAST(max(length(category_code)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE category_code IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(category_code) = 'nan') AS nan_count,
  count(*) FILTER (WHERE category_code = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'brand' AS column_name,
  count(*) AS total_count,
  count(DISTINCT brand) + CASE WHEN count(*) FILTER (WHERE brand IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(brand)) AS INTEGER) AS min_length,
  CAST(max(length(brand)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE brand IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(brand) = 'nan') AS nan_count,
  count(*) FILTER (WHERE brand = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'price' AS column_name,
  count(*) AS total_count,
  count(DISTINCT CAST(price AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(price AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(CAST(price AS VARCHAR))) AS INTEGER) AS min_length,
  CAST(max(length(CAST(price AS VARCHAR))) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE CAST(price AS VARCHAR) IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(CAST(price AS VARCHAR)) = 'nan') AS nan_count,
  count(*) FILTER (WHERE CAST(price AS VARCHAR) = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'user_id' AS column_name,
  count(*) AS total_count,
  count(DISTINCT CAST(user_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(user_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  count(DISTINCT CAST(user_id AS VARCHAR)) + CASE WHEN count(*) FILTER (WHERE CAST(user_id AS VARCHAR) IS NULL) > 0 THEN 1 ELSE 0 END AS id_distinct_count,
  CAST(min(length(CAST(user_id AS VARCHAR))) AS INTEGER) AS min_length,
  CAST(max(length(CAST(user_id AS VARCHAR))) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE CAST(user_id AS VARCHAR) IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(CAST(user_id AS VARCHAR)) = 'nan') AS nan_count,
  count(*) FILTER (WHERE CAST(user_id AS VARCHAR) = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'user_session' AS column_name,
  count(*) AS total_count,
  count(DISTINCT user_session) + CASE WHEN count(*) FILTER (WHERE user_session IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(user_session)) AS INTEGER) AS min_length,
  CAST(max(length(user_session)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE user_session IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(user_session) = 'nan') AS nan_count,
  count(*) FILTER (WHERE user_session = '') AS empty_count
FROM shop_events
UNION ALL
SELECT 'source_file' AS column_name,
  count(*) AS total_count,
  count(DISTINCT source_file) + CASE WHEN count(*) FILTER (WHERE source_file IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_values_count,
  CAST(NULL AS BIGINT) AS id_distinct_count,
  CAST(min(length(source_file)) AS INTEGER) AS min_length,
  CAST(max(length(source_file)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE source_file IS NULL) AS null_count,
  count(*) FILTER (WHERE lower(source_file) = 'nan') AS nan_count,
  count(*) FILTER (WHERE source_file = '') AS empty_count
FROM shop_events
