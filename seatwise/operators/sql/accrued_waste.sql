WITH calendar AS (SELECT unnest(generate_series(DATE '2025-09-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS d),
changes AS (
  SELECT subscription_id, changed_at, arg_max(monthly_cost, change_id) AS cost, arg_max(seats_purchased, change_id) AS bought
  FROM subscription_updates GROUP BY ALL),
states AS (
  SELECT subscription_id, NULL AS changed_at, monthly_cost AS cost, seats_purchased AS bought FROM subscriptions
  UNION ALL SELECT * FROM changes),
versions AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST) AS until FROM states),
prices AS (
  SELECT subscription_id, d, cost, bought FROM versions JOIN calendar
  ON (changed_at IS NULL OR changed_at::TIMESTAMP < d + INTERVAL 1 DAY) AND (until IS NULL OR until::TIMESTAMP >= d + INTERVAL 1 DAY)),
pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
used AS (
  SELECT DISTINCT subscription_id, user_id, d FROM
  (SELECT DISTINCT subscription_id, user_id, event_date FROM usage_events JOIN pairs USING (subscription_id, user_id))
  JOIN calendar ON event_date BETWEEN d - 60 AND d),
idle AS (
  SELECT subscription_id, d, seats - coalesce(in_use, 0) AS idle_seats
  FROM (SELECT subscription_id, count(*) AS seats FROM pairs GROUP BY ALL) CROSS JOIN calendar
  LEFT JOIN (SELECT subscription_id, d, count(*) AS in_use FROM used GROUP BY ALL) USING (subscription_id, d)),
amounts AS (
  SELECT subscription_id, date_trunc('month', d)::DATE AS month, idle_seats,
    (cost * 100)::HUGEINT * idle_seats AS cents, bought::HUGEINT * day(last_day(d)) AS parts
  FROM idle JOIN prices USING (subscription_id, d) WHERE idle_seats > 0)
SELECT subscription_id, month, sum(idle_seats)::BIGINT AS idle_seat_days,
  (sum(CASE WHEN parts = 0 THEN 0 ELSE sign(cents) * ((2 * abs(cents) + parts) // (2 * parts)) END) / 100)::DECIMAL(18,2) AS accrued_waste
FROM amounts GROUP BY ALL
