-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT s.subscription_id, s.team_id, t.tool_name, s.monthly_cost, s.seats_purchased,
  CAST(0 AS BIGINT) AS idle_seat_count, CAST(0 AS DECIMAL(18,2)) AS estimated_wasted_spend
FROM subscriptions s JOIN tools t ON t.tool_id = s.tool_id WHERE upper(trim(s.status)) = 'UNDER_REVIEW'
ORDER BY s.monthly_cost DESC, s.subscription_id
