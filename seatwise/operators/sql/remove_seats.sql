-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
WITH removed AS (SELECT DISTINCT subscription_id, user_id FROM seat_removals),
marked AS (SELECT x.subscription_id, r.subscription_id IS NOT NULL AS gone
  FROM subscription_seats x LEFT JOIN removed r ON r.subscription_id = x.subscription_id AND r.user_id = x.user_id),
emptied AS (SELECT subscription_id FROM marked GROUP BY subscription_id HAVING count(*) FILTER (WHERE NOT gone) = 0)
SELECT s.subscription_id, s.team_id, s.tool_id, s.plan_name, s.monthly_cost, s.seats_purchased, s.start_date,
  CASE WHEN e.subscription_id IS NOT NULL THEN 'UNDER_REVIEW' ELSE s.status END AS status
FROM subscriptions s LEFT JOIN emptied e ON e.subscription_id = s.subscription_id
