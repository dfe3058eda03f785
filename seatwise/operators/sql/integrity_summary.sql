-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH d AS (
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
), o AS (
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
), i AS (
SELECT 'teams' AS table_name, 'null:team_id' AS rule, CAST(team_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM teams WHERE team_id IS NULL GROUP BY team_id
UNION ALL
SELECT 'teams' AS table_name, 'null:team_name' AS rule, CAST(team_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM teams WHERE team_name IS NULL GROUP BY team_id
UNION ALL
SELECT 'teams' AS table_name, 'width:team_name' AS rule, CAST(team_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM teams WHERE length(team_name) > 100 GROUP BY team_id
UNION ALL
SELECT 'users' AS table_name, 'null:user_id' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE user_id IS NULL GROUP BY user_id
UNION ALL
SELECT 'users' AS table_name, 'null:team_id' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE team_id IS NULL GROUP BY user_id
UNION ALL
SELECT 'users' AS table_name, 'null:full_name' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE full_name IS NULL GROUP BY user_id
UNION ALL
SELECT 'users' AS table_name, 'null:email' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE email IS NULL GROUP BY user_id
UNION ALL
SELECT 'users' AS table_name, 'width:full_name' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE length(full_name) > 150 GROUP BY user_id
UNION ALL
SELECT 'users' AS table_name, 'width:email' AS rule, CAST(user_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM users WHERE length(email) > 150 GROUP BY user_id
UNION ALL
SELECT 'tools' AS table_name, 'null:tool_id' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE tool_id IS NULL GROUP BY tool_id
UNION ALL
SELECT 'tools' AS table_name, 'null:tool_name' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE tool_name IS NULL GROUP BY tool_id
UNION ALL
SELECT 'tools' AS table_name, 'null:category' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE category IS NULL GROUP BY tool_id
UNION ALL
SELECT 'tools' AS table_name, 'width:tool_name' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE length(tool_name) > 150 GROUP BY tool_id
UNION ALL
SELECT 'tools' AS table_name, 'width:vendor' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE length(vendor) > 150 GROUP BY tool_id
UNION ALL
SELECT 'tools' AS table_name, 'width:category' AS rule, CAST(tool_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM tools WHERE length(category) > 80 GROUP BY tool_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:subscription_id' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE subscription_id IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:team_id' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE team_id IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:tool_id' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE tool_id IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:monthly_cost' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE monthly_cost IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:seats_purchased' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE seats_purchased IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:start_date' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE start_date IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'null:status' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE status IS NULL GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'width:plan_name' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE length(plan_name) > 100 GROUP BY subscription_id
UNION ALL
SELECT 'subscriptions' AS table_name, 'width:status' AS rule, CAST(subscription_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscriptions WHERE length(status) > 20 GROUP BY subscription_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'null:seat_id' AS rule, CAST(seat_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats WHERE seat_id IS NULL GROUP BY seat_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'null:subscription_id' AS rule, CAST(seat_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats WHERE subscription_id IS NULL GROUP BY seat_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'null:user_id' AS rule, CAST(seat_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats WHERE user_id IS NULL GROUP BY seat_id
UNION ALL
SELECT 'subscription_seats' AS table_name, 'null:assigned_at' AS rule, CAST(seat_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM subscription_seats WHERE assigned_at IS NULL GROUP BY seat_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:event_id' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE event_id IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:subscription_id' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE subscription_id IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:user_id' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE user_id IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:event_date' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE event_date IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:event_type' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE event_type IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'null:received_at' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE received_at IS NULL GROUP BY event_id
UNION ALL
SELECT 'usage_events' AS table_name, 'width:event_type' AS rule, CAST(event_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows FROM usage_events WHERE length(event_type) > 20 GROUP BY event_id
),
f AS (SELECT 'duplicate' AS check_name, * FROM d UNION ALL SELECT 'orphan', * FROM o UNION ALL SELECT 'invalid', * FROM i)
SELECT check_name, table_name, rule, CAST(count(*) AS BIGINT) AS n_keys, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM f GROUP BY check_name, table_name, rule
