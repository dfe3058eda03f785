-- Reference result at the default parameters, in DuckDB SQL.
WITH thresholds(days, cutoff) AS (VALUES (30, DATE '2026-05-31'), (60, DATE '2026-05-01'), (90, DATE '2026-04-01'), (180, DATE '2026-01-01')),
pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
counts AS (SELECT t.days, p.subscription_id,
    CAST(count(*) FILTER (WHERE l.last_used_date IS NULL OR l.last_used_date < t.cutoff) AS BIGINT) AS idle_seats
  FROM thresholds t CROSS JOIN pairs p
  LEFT JOIN last_use l ON l.subscription_id = p.subscription_id AND l.user_id = p.user_id
  GROUP BY t.days, p.subscription_id),
idle AS (SELECT c.days, c.idle_seats, CAST(CAST(CASE WHEN s.seats_purchased = 0 THEN 0 ELSE sign((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) * sign(s.seats_purchased) * ((2 * abs((CAST(s.monthly_cost * 100 AS HUGEINT) * c.idle_seats)) + abs(s.seats_purchased)) // (2 * abs(s.seats_purchased))) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS w
  FROM counts c JOIN subscriptions s ON s.subscription_id = c.subscription_id JOIN tools t ON t.tool_id = s.tool_id
  WHERE c.idle_seats > 0)
SELECT CAST(t.days AS INTEGER) AS days, CAST(count(i.days) AS BIGINT) AS subscriptions,
  CAST(COALESCE(sum(i.idle_seats), 0) AS BIGINT) AS idle_seats, CAST(COALESCE(sum(i.w), 0) AS DECIMAL(18,2)) AS total_wasted_spend
FROM thresholds t LEFT JOIN idle i ON i.days = t.days GROUP BY t.days ORDER BY t.days
