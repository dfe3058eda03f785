-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
counts AS (SELECT p.subscription_id, CAST(count(*) AS BIGINT) AS total_seats,
  CAST(count(*) FILTER (WHERE l.last_used_date IS NULL OR l.last_used_date < DATE '2026-05-01') AS BIGINT) AS idle_seats
  FROM pairs p LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
  GROUP BY p.subscription_id),
plan AS (SELECT s.subscription_id, s.team_id, t.tool_name, s.status, s.seats_purchased,
    COALESCE(c.total_seats, 0) AS assigned_seats,
    COALESCE(c.total_seats, 0) - COALESCE(c.idle_seats, 0) AS seats_in_use, s.monthly_cost
  FROM subscriptions s LEFT JOIN counts c ON c.subscription_id = s.subscription_id
  LEFT JOIN tools t ON t.tool_id = s.tool_id
  WHERE upper(trim(s.status)) <> 'CANCELLED')
SELECT subscription_id, team_id, tool_name, status, seats_purchased, CAST(assigned_seats AS BIGINT) AS assigned_seats,
  CAST(seats_in_use AS BIGINT) AS seats_in_use, CAST(seats_purchased - seats_in_use AS BIGINT) AS reclaimable_seats, monthly_cost,
  CAST(CAST(CASE WHEN seats_purchased = 0 THEN 0 ELSE sign((CAST(monthly_cost * 100 AS HUGEINT) * (seats_purchased - seats_in_use))) * sign(seats_purchased) * ((2 * abs((CAST(monthly_cost * 100 AS HUGEINT) * (seats_purchased - seats_in_use))) + abs(seats_purchased)) // (2 * abs(seats_purchased))) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS monthly_saving
FROM plan WHERE seats_purchased - seats_in_use > 0
ORDER BY monthly_saving DESC, subscription_id
