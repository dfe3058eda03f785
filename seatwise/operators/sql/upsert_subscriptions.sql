-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM subscription_updates),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status FROM latest
UNION ALL
SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status FROM subscriptions s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.subscription_id = s.subscription_id)
