-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM subscription_updates),
latest AS (SELECT * FROM ranked WHERE rn = 1),
new_subs AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = l.subscription_id))
SELECT n.subscription_id, u.user_id, DATE '2026-06-30' AS assigned_at
FROM new_subs n JOIN users u ON u.team_id = n.team_id
