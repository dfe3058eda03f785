-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
counts AS (SELECT p.subscription_id, CAST(count(*) AS BIGINT) AS total_seats,
  CAST(count(*) FILTER (WHERE l.last_used_date IS NULL OR l.last_used_date < DATE '2026-05-01') AS BIGINT) AS idle_seats
  FROM pairs p LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
  GROUP BY p.subscription_id),
candidates AS (SELECT subscription_id, total_seats, idle_seats FROM counts WHERE 2 * idle_seats >= total_seats),
flagged AS (SELECT s.subscription_id, s.team_id, s.tool_id, s.plan_name, s.monthly_cost, s.seats_purchased, s.start_date, CASE WHEN upper(trim(s.status)) = 'ACTIVE' AND c.subscription_id IS NOT NULL THEN 'UNDER_REVIEW' ELSE s.status END AS status
  FROM subscriptions s LEFT JOIN candidates c ON c.subscription_id = s.subscription_id)
SELECT s.subscription_id, s.status AS old_status, f.status AS new_status
FROM subscriptions s JOIN flagged f ON f.subscription_id = s.subscription_id WHERE s.status IS DISTINCT FROM f.status
