-- Reference result at the default parameters (as_of 2026-06-30, 60 idle days), in DuckDB SQL.
SELECT upper(trim(status)) AS status, CAST(count(*) AS BIGINT) AS subscriptions,
  CAST(COALESCE(sum(monthly_cost), 0) AS DECIMAL(18,2)) AS total_monthly_spend
FROM subscriptions GROUP BY upper(trim(status))
