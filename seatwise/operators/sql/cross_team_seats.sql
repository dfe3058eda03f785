-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats)
SELECT p.subscription_id, p.user_id, s.team_id AS paying_team_id, u.team_id AS user_team_id
FROM pairs p JOIN subscriptions s ON s.subscription_id = p.subscription_id JOIN users u ON u.user_id = p.user_id
WHERE s.team_id IS DISTINCT FROM u.team_id
