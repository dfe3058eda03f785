-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
agg AS (SELECT subscription_id, user_id,
    max(event_date) FILTER (WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS last_on_time,
    max(event_date) AS last_final
  FROM usage_events WHERE user_id IS NOT NULL GROUP BY subscription_id, user_id),
v AS (SELECT p.subscription_id, p.user_id, a.last_on_time, a.last_final,
    (a.last_on_time IS NULL OR a.last_on_time < DATE '2026-05-01') AS idle_on_time,
    (a.last_final IS NULL OR a.last_final < DATE '2026-05-01') AS idle_final
  FROM pairs p LEFT JOIN agg a ON a.subscription_id = p.subscription_id AND a.user_id = p.user_id)
SELECT * FROM v WHERE idle_on_time <> idle_final
