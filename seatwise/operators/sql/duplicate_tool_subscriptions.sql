-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH g AS (SELECT team_id, tool_id, CAST(count(*) AS BIGINT) AS subscriptions,
    list_sort(list(subscription_id)) AS subscription_ids, CAST(sum(monthly_cost) AS DECIMAL(18,2)) AS total_monthly_cost
  FROM subscriptions WHERE upper(trim(status)) = 'ACTIVE' GROUP BY team_id, tool_id HAVING count(*) >= 2)
SELECT g.team_id, g.tool_id, t.tool_name, g.subscriptions, g.subscription_ids, g.total_monthly_cost
FROM g LEFT JOIN tools t ON t.tool_id = g.tool_id
ORDER BY g.total_monthly_cost DESC, g.team_id, g.tool_id
