-- Reference result, in DuckDB SQL.
SELECT table_name, n_rows AS rows_loaded FROM (
SELECT 'teams' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 0 AS o FROM teams
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 2 AS o FROM users
UNION ALL
SELECT 'tools' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 1 AS o FROM tools
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 3 AS o FROM subscriptions
UNION ALL
SELECT 'subscription_seats' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 4 AS o FROM subscription_seats
UNION ALL
SELECT 'usage_events' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 5 AS o FROM usage_events
) ORDER BY o
