-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT team_id, CAST(count(*) AS BIGINT) AS subscriptions, CAST(COALESCE(sum(monthly_cost), 0) AS DECIMAL(18,2)) AS total_monthly_spend,
  CAST(COALESCE(sum(monthly_cost) FILTER (WHERE upper(trim(status)) = 'UNDER_REVIEW'), 0) AS DECIMAL(18,2)) AS flagged_monthly_spend
FROM subscriptions GROUP BY team_id
