WITH used AS (
  SELECT DISTINCT subscription_id, user_id, event_date FROM usage_events
  JOIN (SELECT DISTINCT subscription_id, user_id FROM subscription_seats) USING (subscription_id, user_id)
  WHERE event_date <= DATE '2026-06-30'),
following AS (
  SELECT *, lead(event_date) OVER (PARTITION BY subscription_id, user_id ORDER BY event_date) AS next_use FROM used),
seats AS (
  SELECT subscription_id, user_id, min(event_date) AS start,
    min(event_date + 61) FILTER ((next_use IS NULL OR next_use > event_date + 61) AND event_date + 61 <= DATE '2026-06-30') AS idle
  FROM following GROUP BY ALL),
durations AS (
  SELECT tool_id, (coalesce(idle, DATE '2026-06-30') - start)::INT AS duration_days, idle IS NOT NULL AS is_over
  FROM seats JOIN subscriptions USING (subscription_id) JOIN tools USING (tool_id)),
steps AS (
  SELECT tool_id, duration_days, count(*) AS seats, count(*) FILTER (is_over) AS ended FROM durations GROUP BY ALL),
risks AS (
  SELECT *, (sum(seats) OVER (PARTITION BY tool_id ORDER BY duration_days DESC))::BIGINT AS at_risk FROM steps)
SELECT tool_id, duration_days, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY tool_id ORDER BY duration_days) AS share_in_use
FROM risks WHERE ended > 0
