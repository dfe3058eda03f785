-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH s AS (SELECT s.subscription_id, s.team_id, s.monthly_cost, t.tool_name, t.category, lower(strip_accents(t.category)) AS k FROM subscriptions s JOIN tools t ON t.tool_id = s.tool_id WHERE upper(trim(s.status)) = 'ACTIVE')
SELECT team_id, min(category) AS category, CAST(count(*) AS BIGINT) AS subscriptions,
  list_sort(list(tool_name)) AS tool_names, CAST(sum(monthly_cost) AS DECIMAL(18,2)) AS total_monthly_cost
FROM s GROUP BY team_id, k HAVING count(*) >= 2
