-- Valid events once each, with lower-case types and brands and each category's most frequent code.
WITH codes AS (
  SELECT category_id, category_code AS code FROM shop_events WHERE category_id IS NOT NULL AND category_code <> ''
  GROUP BY category_id, category_code QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT DISTINCT event_time, lower(trim(event_type, ' ')) AS event_type, product_id, category_id,
  CASE WHEN category_id IS NULL THEN category_code ELSE code END AS category_code,
  coalesce(nullif(lower(trim(brand, ' ')), ''), 'Unknown') AS brand, price, user_id, user_session
FROM shop_events LEFT JOIN codes USING (category_id) WHERE user_session <> ''
