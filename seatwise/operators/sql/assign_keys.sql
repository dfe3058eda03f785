-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH new_rows AS (SELECT change_id, min(changed_at) AS changed_at FROM subscription_updates u
  WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id) GROUP BY change_id),
top AS (SELECT COALESCE(max(subscription_id), 0) AS m FROM subscriptions)
SELECT n.change_id, CAST(top.m + row_number() OVER (ORDER BY n.changed_at, n.change_id) AS BIGINT) AS new_id
FROM new_rows n CROSS JOIN top
