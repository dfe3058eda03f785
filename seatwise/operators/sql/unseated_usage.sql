-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT e.subscription_id, e.user_id, CAST(count(DISTINCT e.event_id) AS BIGINT) AS n_events,
  min(e.event_date) AS first_date, max(e.event_date) AS last_date
FROM usage_events e
WHERE e.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscription_seats x WHERE x.subscription_id = e.subscription_id AND x.user_id = e.user_id)
GROUP BY e.subscription_id, e.user_id
