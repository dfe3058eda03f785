-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT 'teams' AS table_name, 'team_id' AS rule, concat_ws('|', CAST(team_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM teams GROUP BY team_id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS rule, concat_ws('|', CAST(user_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'email' AS rule, min(email) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users GROUP BY lower(strip_accents(email)) HAVING count(*) > 1
UNION ALL
SELECT 'tools' AS table_name, 'tool_id' AS rule, concat_ws('|', CAST(tool_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools GROUP BY tool_id HAVING count(*) > 1
UNION ALL
SELECT 'tools' AS table_name, 'tool_name' AS rule, min(tool_name) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools GROUP BY lower(strip_accents(tool_name)) HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS rule, concat_ws('|', CAST(subscription_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'team_id+tool_id' AS rule, concat_ws('|', CAST(team_id AS VARCHAR), CAST(tool_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions GROUP BY team_id, tool_id HAVING count(*) > 1
UNION ALL
SELECT 'subscription_seats' AS table_name, 'seat_id' AS rule, concat_ws('|', CAST(seat_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats GROUP BY seat_id HAVING count(*) > 1
UNION ALL
SELECT 'subscription_seats' AS table_name, 'subscription_id+user_id' AS rule, concat_ws('|', CAST(subscription_id AS VARCHAR), CAST(user_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats GROUP BY subscription_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'usage_events' AS table_name, 'event_id' AS rule, concat_ws('|', CAST(event_id AS VARCHAR)) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events GROUP BY event_id HAVING count(*) > 1
