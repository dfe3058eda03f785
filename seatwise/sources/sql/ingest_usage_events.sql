-- Reference result, in DuckDB SQL.
WITH events AS (SELECT DISTINCT event_id, subscription_id, user_id, event_date, event_type, received_at FROM usage_events)
SELECT e.* FROM events e
WHERE e.user_id IS NOT NULL AND e.event_type IS NOT NULL AND length(e.event_type) <= 20
  AND EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = e.subscription_id)
  AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)
