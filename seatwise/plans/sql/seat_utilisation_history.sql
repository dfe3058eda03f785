-- Reference result at the default parameters, in DuckDB SQL.
WITH days(as_of) AS (VALUES (DATE '2025-08-31'), (DATE '2025-09-30'), (DATE '2025-10-31'), (DATE '2025-11-30'), (DATE '2025-12-31'), (DATE '2026-01-31'), (DATE '2026-02-28'), (DATE '2026-03-31'), (DATE '2026-04-30'), (DATE '2026-05-31'), (DATE '2026-06-30')),
pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
used AS (SELECT DISTINCT d.as_of, e.subscription_id, e.user_id FROM days d JOIN usage_events e
  ON e.user_id IS NOT NULL AND e.event_date <= d.as_of AND e.event_date >= d.as_of - INTERVAL 60 DAY),
counts AS (SELECT d.as_of, p.subscription_id, CAST(count(*) AS BIGINT) AS total_seats,
    CAST(count(u.user_id) AS BIGINT) AS used_seats
  FROM days d CROSS JOIN pairs p
  LEFT JOIN used u ON u.as_of = d.as_of AND u.subscription_id = p.subscription_id AND u.user_id = p.user_id
  GROUP BY d.as_of, p.subscription_id)
SELECT subscription_id, as_of, total_seats, used_seats, CAST(used_seats AS DOUBLE) / total_seats AS utilisation FROM counts
