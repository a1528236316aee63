-- Purchases and exact purchase value per brand.
SELECT coalesce(brand, 'Unknown') AS brand, count(*) AS n_purchases,
  CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS purchase_value
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
