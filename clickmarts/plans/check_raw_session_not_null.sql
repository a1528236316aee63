-- Landed rows without any session id.
SELECT * FROM shop_events WHERE user_session IS NULL
