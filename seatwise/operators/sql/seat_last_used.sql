-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id)
SELECT p.subscription_id, p.user_id, l.last_used_date
FROM pairs p LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
