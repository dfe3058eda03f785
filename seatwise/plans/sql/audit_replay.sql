-- Reference result at the default parameters, in DuckDB SQL.
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
used AS (SELECT DISTINCT d.as_of, e.subscription_id, e.user_id FROM days d JOIN usage_events e
  ON e.user_id IS NOT NULL AND e.event_date <= d.as_of AND e.event_date >= d.as_of - INTERVAL 60 DAY),
counts AS (SELECT d.as_of, p.subscription_id, count(*) AS total_seats, count(*) FILTER (WHERE u.user_id IS NULL) AS idle_seats
  FROM days d CROSS JOIN pairs p
  LEFT JOIN used u ON u.as_of = d.as_of AND u.subscription_id = p.subscription_id AND u.user_id = p.user_id
  GROUP BY d.as_of, p.subscription_id),
first_day AS (SELECT subscription_id, min(as_of) AS flagged_on FROM counts WHERE 2 * idle_seats >= total_seats GROUP BY subscription_id)
SELECT s.subscription_id, f.flagged_on FROM subscriptions s JOIN first_day f ON f.subscription_id = s.subscription_id
WHERE upper(trim(s.status)) = 'ACTIVE'
