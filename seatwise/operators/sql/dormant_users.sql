-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
per_seat AS (SELECT p.user_id, l.last_used_date,
    COALESCE(CAST(CAST(CASE WHEN s.seats_purchased = 0 THEN 0 ELSE sign((CAST(s.monthly_cost * 100 AS HUGEINT) * 1)) * sign(s.seats_purchased) * ((2 * abs((CAST(s.monthly_cost * 100 AS HUGEINT) * 1)) + abs(s.seats_purchased)) // (2 * abs(s.seats_purchased))) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS share
  FROM pairs p LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
  LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id),
per_user AS (SELECT user_id, CAST(count(*) AS BIGINT) AS seats, max(last_used_date) AS last_used_date,
    CAST(sum(share) AS DECIMAL(18,2)) AS idle_monthly_cost,
    count(*) FILTER (WHERE last_used_date >= DATE '2026-05-01') AS used
  FROM per_seat GROUP BY user_id)
SELECT p.user_id, u.team_id, u.full_name, u.email, p.seats, p.last_used_date, p.idle_monthly_cost
FROM per_user p LEFT JOIN users u ON u.user_id = p.user_id
WHERE p.used = 0
ORDER BY p.idle_monthly_cost DESC, p.user_id
