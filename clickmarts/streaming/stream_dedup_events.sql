-- Each distinct event row exactly once.
SELECT DISTINCT * FROM shop_events
