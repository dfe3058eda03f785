-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT subscription_id, team_id, tool_id, monthly_cost, seats_purchased, status FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM subscription_seats x WHERE x.subscription_id = s.subscription_id)
