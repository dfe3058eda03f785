-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM subscription_updates),
latest AS (SELECT * FROM ranked WHERE rn = 1),
new_subs AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = l.subscription_id)),
batch AS (SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, 1 AS seats_purchased, start_date, 'ACTIVE' AS status FROM new_subs),
tagged AS (SELECT subscription_id, team_id, tool_id, false AS is_new FROM subscriptions
  UNION ALL SELECT subscription_id, team_id, tool_id, true FROM batch),
bad AS (
  SELECT 1 AS x FROM tagged GROUP BY subscription_id HAVING count(*) > 1 AND bool_or(is_new)
  UNION ALL SELECT 1 FROM tagged GROUP BY team_id, tool_id HAVING count(*) > 1 AND bool_or(is_new)
  UNION ALL SELECT 1 FROM batch b WHERE b.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = b.team_id)
  UNION ALL SELECT 1 FROM batch b WHERE b.tool_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tools t WHERE t.tool_id = b.tool_id)
  UNION ALL SELECT 1 FROM batch WHERE subscription_id IS NULL OR team_id IS NULL OR tool_id IS NULL OR monthly_cost IS NULL
    OR start_date IS NULL OR length(plan_name) > 100)
SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status FROM subscriptions
UNION ALL
SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status FROM batch WHERE NOT EXISTS (SELECT 1 FROM bad)
