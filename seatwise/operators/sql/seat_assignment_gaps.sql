-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
assigned AS (SELECT subscription_id, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY subscription_id)
SELECT s.subscription_id, s.team_id, s.seats_purchased, COALESCE(a.n, 0) AS assigned_seats,
  CAST(s.seats_purchased - COALESCE(a.n, 0) AS BIGINT) AS seat_gap
FROM subscriptions s LEFT JOIN assigned a ON a.subscription_id = s.subscription_id
WHERE s.seats_purchased <> COALESCE(a.n, 0)
