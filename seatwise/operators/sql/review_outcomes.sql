WITH changes AS (
  SELECT subscription_id, changed_at, arg_max(monthly_cost, change_id) AS cost, arg_max(status, change_id) AS status FROM subscription_updates GROUP BY ALL),
states AS (
  SELECT subscription_id, NULL AS valid_from, monthly_cost AS cost, upper(trim(status)) AS status FROM subscriptions
  UNION ALL SELECT subscription_id, changed_at, cost, upper(trim(status)) FROM changes),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to, lead(status) OVER w AS next_status, lead(cost) OVER w AS next_cost,
    row_number() OVER w - row_number() OVER (PARTITION BY subscription_id, status ORDER BY valid_from NULLS FIRST) AS run
  FROM states WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)),
reviews AS (
  SELECT subscription_id, min(version)::INT AS first_version, arg_min(struct_pack(at := valid_from), version).at AS opened_at, arg_min(cost, version) AS cost_before,
    arg_max(struct_pack(at := valid_to, status := next_status, cost := next_cost), version) AS after
  FROM versions WHERE status = 'UNDER_REVIEW' GROUP BY subscription_id, run),
priced AS (SELECT *, CASE after.status WHEN 'CANCELLED' THEN 0 ELSE after.cost END::DECIMAL(10,2) AS cost_after FROM reviews)
SELECT subscription_id, first_version, opened_at, after.at AS closed_at, after.status AS outcome, cost_before, cost_after,
  (cost_before - cost_after)::DECIMAL(18,2) AS monthly_saving
FROM priced
