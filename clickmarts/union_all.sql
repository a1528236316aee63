-- Valid rows appended to the others: every row once.
SELECT * FROM shop_events
