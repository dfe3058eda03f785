WITH used AS (
  SELECT DISTINCT subscription_id, user_id, event_date FROM usage_events
  JOIN (SELECT DISTINCT subscription_id, user_id FROM subscription_seats) USING (subscription_id, user_id)
  WHERE event_date <= DATE '2026-06-30'),
following AS (
  SELECT *, lead(event_date) OVER (PARTITION BY subscription_id, user_id ORDER BY event_date) AS next_use FROM used)
SELECT subscription_id, user_id, event_date AS last_used_date, event_date + 61 AS idle_since, next_use AS resumed_on
FROM following
WHERE (next_use IS NULL OR next_use > event_date + 61) AND event_date + 61 <= DATE '2026-06-30'
