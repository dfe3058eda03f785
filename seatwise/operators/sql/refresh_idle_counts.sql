WITH days AS (SELECT unnest([DATE '2026-06-23', DATE '2026-06-30']) AS d),
pairs AS (
  SELECT DISTINCT d, subscription_id, user_id FROM subscription_seats JOIN days ON assigned_at <= d
  WHERE NOT EXISTS (FROM seat_removals r WHERE r.subscription_id = subscription_seats.subscription_id AND r.user_id = subscription_seats.user_id
    AND r.requested_at::TIMESTAMP < d + INTERVAL 1 DAY)),
last_use AS (
  SELECT d, subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events JOIN days ON received_at::TIMESTAMP < d + INTERVAL 1 DAY GROUP BY ALL),
counts AS (
  SELECT d, subscription_id, count(*) AS total, count(*) FILTER (last_used_date IS NULL OR last_used_date < d - 60) AS idle
  FROM pairs LEFT JOIN last_use USING (d, subscription_id, user_id) GROUP BY ALL)
SELECT subscription_id,
  coalesce(max(total) FILTER (d = DATE '2026-06-23'), 0) AS total_seats_before, coalesce(max(idle) FILTER (d = DATE '2026-06-23'), 0) AS idle_seats_before,
  coalesce(max(total) FILTER (d = DATE '2026-06-30'), 0) AS total_seats, coalesce(max(idle) FILTER (d = DATE '2026-06-30'), 0) AS idle_seats
FROM counts GROUP BY ALL
