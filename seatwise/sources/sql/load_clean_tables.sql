-- Rows refused by a first load that keeps every table rule, in DuckDB SQL.
WITH team_rules AS (SELECT DISTINCT team_id AS id, CASE WHEN team_id IS NULL OR team_name IS NULL THEN 'null' WHEN length(team_name) > 100 THEN 'width' END AS rule FROM teams),
tool_checks AS (SELECT DISTINCT tool_id AS id, lower(strip_accents(tool_name)) AS k, CASE WHEN tool_id IS NULL OR tool_name IS NULL OR category IS NULL THEN 'null'
  WHEN length(tool_name) > 150 OR length(vendor) > 150 OR length(category) > 80 THEN 'width' END AS rule FROM tools),
tool_rules AS (SELECT id, CASE WHEN rule IS NULL AND id > min(id) FILTER (WHERE rule IS NULL) OVER (PARTITION BY k) THEN 'duplicate' ELSE rule END AS rule FROM tool_checks),
user_checks AS (SELECT DISTINCT user_id AS id, lower(strip_accents(email)) AS k, CASE WHEN user_id IS NULL OR team_id IS NULL OR full_name IS NULL OR email IS NULL THEN 'null'
  WHEN length(full_name) > 150 OR length(email) > 150 THEN 'width'
  WHEN team_id NOT IN (SELECT id FROM team_rules WHERE rule IS NULL) THEN 'orphan' END AS rule FROM users),
user_rules AS (SELECT id, CASE WHEN rule IS NULL AND id > min(id) FILTER (WHERE rule IS NULL) OVER (PARTITION BY k) THEN 'duplicate' ELSE rule END AS rule FROM user_checks),
sub_checks AS (SELECT DISTINCT subscription_id AS id, team_id, tool_id, CASE
  WHEN subscription_id IS NULL OR team_id IS NULL OR tool_id IS NULL OR monthly_cost IS NULL OR seats_purchased IS NULL OR start_date IS NULL OR status IS NULL THEN 'null'
  WHEN length(plan_name) > 100 OR length(status) > 20 THEN 'width'
  WHEN team_id NOT IN (SELECT id FROM team_rules WHERE rule IS NULL) OR tool_id NOT IN (SELECT id FROM tool_rules WHERE rule IS NULL) THEN 'orphan' END AS rule FROM subscriptions),
sub_rules AS (SELECT id, CASE WHEN rule IS NULL AND id > min(id) FILTER (WHERE rule IS NULL) OVER (PARTITION BY team_id, tool_id) THEN 'duplicate' ELSE rule END AS rule FROM sub_checks),
seat_checks AS (SELECT DISTINCT seat_id AS id, subscription_id, user_id, CASE
  WHEN seat_id IS NULL OR subscription_id IS NULL OR user_id IS NULL OR assigned_at IS NULL THEN 'null'
  WHEN subscription_id NOT IN (SELECT id FROM sub_rules WHERE rule IS NULL) OR user_id NOT IN (SELECT id FROM user_rules WHERE rule IS NULL) THEN 'orphan' END AS rule FROM subscription_seats),
seat_rules AS (SELECT id, CASE WHEN rule IS NULL AND id > min(id) FILTER (WHERE rule IS NULL) OVER (PARTITION BY subscription_id, user_id) THEN 'duplicate' ELSE rule END AS rule FROM seat_checks),
event_rules AS (SELECT DISTINCT event_id AS id, CASE
  WHEN event_id IS NULL OR subscription_id IS NULL OR user_id IS NULL OR event_date IS NULL OR event_type IS NULL OR received_at IS NULL THEN 'null'
  WHEN length(event_type) > 20 THEN 'width'
  WHEN subscription_id NOT IN (SELECT id FROM sub_rules WHERE rule IS NULL) OR user_id NOT IN (SELECT id FROM user_rules WHERE rule IS NULL) THEN 'orphan' END AS rule FROM usage_events)
SELECT table_name, CAST(id AS VARCHAR) AS key, rule FROM (
  SELECT 'teams' AS table_name, * FROM team_rules UNION ALL SELECT 'tools', * FROM tool_rules UNION ALL SELECT 'users', * FROM user_rules
  UNION ALL SELECT 'subscriptions', * FROM sub_rules UNION ALL SELECT 'subscription_seats', * FROM seat_rules UNION ALL SELECT 'usage_events', * FROM event_rules)
WHERE rule IS NOT NULL
