-- Every state of every subscription with the time it held, in DuckDB SQL.
WITH changes AS (SELECT *, row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) AS rn FROM subscription_updates),
states AS (
  SELECT DISTINCT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status, NULL::TIMESTAMPTZ AS valid_from FROM subscriptions
  UNION ALL
  SELECT subscription_id, team_id, tool_id, plan_name, monthly_cost, seats_purchased, start_date, status, changed_at FROM changes WHERE rn = 1)
SELECT subscription_id, CAST(row_number() OVER w AS INTEGER) AS version, team_id, tool_id, plan_name, monthly_cost, seats_purchased,
  start_date, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM states WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
