-- Active subscriptions of different teams that seat the same people in one category, in DuckDB SQL.
WITH s AS (SELECT s.subscription_id, s.team_id, s.monthly_cost, t.tool_name, t.category, lower(strip_accents(t.category)) AS k
  FROM subscriptions s JOIN tools t ON t.tool_id = s.tool_id WHERE upper(trim(s.status)) = 'ACTIVE'),
held AS (SELECT DISTINCT s.*, p.user_id FROM s JOIN subscription_seats p ON p.subscription_id = s.subscription_id)
SELECT a.subscription_id AS subscription_a, b.subscription_id AS subscription_b, a.category, a.tool_name AS tool_a, b.tool_name AS tool_b,
  CAST(count(*) AS BIGINT) AS shared_users, CAST(a.monthly_cost + b.monthly_cost AS DECIMAL(18,2)) AS combined_monthly_cost
FROM held a JOIN held b ON a.user_id = b.user_id AND a.k = b.k AND a.team_id <> b.team_id AND a.subscription_id < b.subscription_id
GROUP BY ALL ORDER BY shared_users DESC, subscription_a, subscription_b
