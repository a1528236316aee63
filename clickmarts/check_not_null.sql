-- Landed rows without a session.
SELECT * FROM shop_events WHERE user_session IS NULL
