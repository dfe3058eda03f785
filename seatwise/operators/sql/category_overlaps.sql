-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH s AS (SELECT s.subscription_id, s.team_id, s.monthly_cost, t.tool_name, t.category, lower(strip_accents(t.category)) AS k FROM subscriptions s JOIN tools t ON t.tool_id = s.tool_id WHERE upper(trim(s.status)) = 'ACTIVE')
SELECT a.team_id, a.category, a.tool_name AS tool_a, b.tool_name AS tool_b,
  CAST(a.monthly_cost + b.monthly_cost AS DECIMAL(18,2)) AS combined_monthly_cost
FROM s a JOIN s b ON a.team_id = b.team_id AND a.k = b.k AND a.subscription_id < b.subscription_id
ORDER BY combined_monthly_cost DESC, team_id, tool_a, tool_b
