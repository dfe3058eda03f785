-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, 'ACTIVE' AS status FROM subscriptions
