-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id)
SELECT p.subscription_id, p.user_id, s.team_id, t.tool_name, u.full_name, u.email, l.last_used_date,
  CAST(DATE '2026-06-30' - l.last_used_date AS INTEGER) AS days_since_use
FROM pairs p
LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
JOIN subscriptions s ON s.subscription_id = p.subscription_id
LEFT JOIN tools t ON t.tool_id = s.tool_id
LEFT JOIN users u ON u.user_id = p.user_id
WHERE l.last_used_date IS NULL OR l.last_used_date < DATE '2026-05-01'
