-- Reference result at the default parameters, in DuckDB SQL.
WITH days(as_of) AS (VALUES (DATE '2025-08-31'), (DATE '2025-09-30'), (DATE '2025-10-31'), (DATE '2025-11-30'), (DATE '2025-12-31'), (DATE '2026-01-31'), (DATE '2026-02-28'), (DATE '2026-03-31'), (DATE '2026-04-30'), (DATE '2026-05-31'), (DATE '2026-06-30')),
pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
used AS (SELECT DISTINCT d.as_of, e.subscription_id, e.user_id FROM days d JOIN usage_events e
  ON e.user_id IS NOT NULL AND e.event_date <= d.as_of AND e.event_date >= d.as_of - INTERVAL 60 DAY),
counts AS (SELECT d.as_of, p.subscription_id, CAST(count(*) FILTER (WHERE u.user_id IS NULL) AS BIGINT) AS idle_seats
  FROM days d CROSS JOIN pairs p
  LEFT JOIN used u ON u.as_of = d.as_of AND u.subscription_id = p.subscription_id AND u.user_id = p.user_id
  GROUP BY d.as_of, p.subscription_id),
idle AS (SELECT c.as_of, c.idle_seats, CAST(CAST(CASE WHEN s.seats_purchased = 0 THEN 0 ELSE sign((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) * sign(s.seats_purchased) * ((2 * abs((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) + abs(s.seats_purchased)) // (2 * abs(s.seats_purchased))) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS w
  FROM counts c JOIN subscriptions s ON s.subscription_id = c.subscription_id JOIN tools t ON t.tool_id = s.tool_id
  WHERE c.idle_seats > 0)
SELECT d.as_of, CAST(count(i.as_of) AS BIGINT) AS idle_subscriptions, CAST(COALESCE(sum(i.idle_seats), 0) AS BIGINT) AS idle_seats,
  CAST(COALESCE(sum(i.w), 0) AS DECIMAL(18,2)) AS total_wasted_spend
FROM days d LEFT JOIN idle i ON i.as_of = d.as_of GROUP BY d.as_of ORDER BY d.as_of
