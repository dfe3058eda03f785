-- Last use of every seat once accounts of one e-mail address are merged, in DuckDB SQL.
WITH kept AS (SELECT user_id, min(user_id) OVER (PARTITION BY lower(strip_accents(email))) AS kept_id FROM users WHERE email IS NOT NULL),
seats AS (SELECT DISTINCT s.subscription_id, coalesce(k.kept_id, s.user_id) AS user_id FROM subscription_seats s LEFT JOIN kept k ON k.user_id = s.user_id),
used AS (SELECT e.subscription_id, coalesce(k.kept_id, e.user_id) AS user_id, max(e.event_date) AS last_used_date
  FROM usage_events e LEFT JOIN kept k ON k.user_id = e.user_id GROUP BY ALL)
SELECT s.subscription_id, s.user_id, u.last_used_date
FROM seats s LEFT JOIN used u ON u.subscription_id = s.subscription_id AND u.user_id = s.user_id
