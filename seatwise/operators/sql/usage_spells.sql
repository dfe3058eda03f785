WITH used AS (
  SELECT DISTINCT subscription_id, user_id, event_date FROM usage_events
  JOIN (SELECT DISTINCT subscription_id, user_id FROM subscription_seats) USING (subscription_id, user_id)
  WHERE event_date <= DATE '2026-06-30'),
marked AS (
  SELECT *, coalesce(event_date - lag(event_date) OVER w > 61, true)::INT AS begins
  FROM used WINDOW w AS (PARTITION BY subscription_id, user_id ORDER BY event_date)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY subscription_id, user_id ORDER BY event_date) AS spell FROM marked)
SELECT subscription_id, user_id, min(event_date) AS first_day, max(event_date) AS last_day
FROM numbered GROUP BY subscription_id, user_id, spell
