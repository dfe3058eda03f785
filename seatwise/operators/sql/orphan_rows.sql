-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT 'users' AS table_name, 'team_id->teams' AS rule, CAST(x.team_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users x WHERE x.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams y WHERE y.team_id = x.team_id) GROUP BY x.team_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'team_id->teams' AS rule, CAST(x.team_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions x WHERE x.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams y WHERE y.team_id = x.team_id) GROUP BY x.team_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'tool_id->tools' AS rule, CAST(x.tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions x WHERE x.tool_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tools y WHERE y.tool_id = x.tool_id) GROUP BY x.tool_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'subscription_id->subscriptions' AS rule, CAST(x.subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats x WHERE x.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id) GROUP BY x.subscription_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'user_id->users' AS rule, CAST(x.user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id) GROUP BY x.user_id
UNION ALL
SELECT 'usage_events' AS table_name, 'subscription_id->subscriptions' AS rule, CAST(x.subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events x WHERE x.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions y WHERE y.subscription_id = x.subscription_id) GROUP BY x.subscription_id
UNION ALL
SELECT 'usage_events' AS table_name, 'user_id->users' AS rule, CAST(x.user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id) GROUP BY x.user_id
