-- The three most purchased products of each top-level category.
WITH c AS (
  SELECT split_part(category_code, '.', 1) AS top_category, product_id, count(*) AS n_purchases
  FROM shop_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND category_code IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY top_category ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank FROM c
)
SELECT top_category, rank, product_id, n_purchases FROM r WHERE rank <= 3
