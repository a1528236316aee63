-- Distinct codes with their number of dots.
SELECT DISTINCT category_code, CAST(length(category_code) - length(replace(category_code, '.', '')) AS INTEGER) AS depth FROM shop_events
