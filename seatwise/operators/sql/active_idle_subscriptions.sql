-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
counts AS (SELECT p.subscription_id, CAST(count(*) AS BIGINT) AS total_seats,
  CAST(count(*) FILTER (WHERE l.last_used_date IS NULL OR l.last_used_date < DATE '2026-05-01') AS BIGINT) AS idle_seats
  FROM pairs p LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
  GROUP BY p.subscription_id),
idle AS (SELECT s.subscription_id, s.team_id, s.tool_id, t.tool_name, t.category, s.monthly_cost, s.seats_purchased,
  c.idle_seats AS idle_seat_count, CAST(CAST(CASE WHEN s.seats_purchased = 0 THEN 0 ELSE sign((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) * sign(s.seats_purchased) * ((2 * abs((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) + abs(s.seats_purchased)) // (2 * abs(s.seats_purchased))) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS estimated_wasted_spend
  FROM counts c JOIN subscriptions s ON s.subscription_id = c.subscription_id JOIN tools t ON t.tool_id = s.tool_id
  WHERE c.idle_seats > 0)
SELECT i.subscription_id, i.team_id, i.tool_name, i.monthly_cost, i.seats_purchased, i.idle_seat_count AS seats_with_no_recent_use
FROM idle i JOIN subscriptions s ON s.subscription_id = i.subscription_id WHERE upper(trim(s.status)) = 'ACTIVE'
