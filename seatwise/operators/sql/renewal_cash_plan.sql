WITH last_use AS (SELECT subscription_id, user_id, max(event_date) AS last_used_date FROM usage_events GROUP BY ALL),
idle AS (
  SELECT subscription_id, count(*) FILTER (last_used_date IS NULL OR last_used_date < DATE '2026-05-01') AS idle_seats
  FROM (SELECT DISTINCT subscription_id, user_id FROM subscription_seats) LEFT JOIN last_use USING (subscription_id, user_id) GROUP BY ALL),
amounts AS (
  SELECT *, (monthly_cost * 100)::HUGEINT * coalesce(idle_seats, 0) AS cents, CASE lower(trim(billing_term)) WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 END AS months
  FROM subscriptions JOIN subscription_renewals USING (subscription_id) JOIN subscription_terms USING (subscription_id) LEFT JOIN idle USING (subscription_id)
  WHERE upper(trim(status)) <> 'CANCELLED'),
waste AS (
  SELECT *, CASE WHEN seats_purchased = 0 OR tool_id NOT IN (SELECT tool_id FROM tools) THEN 0
    ELSE sign(cents) * ((2 * abs(cents) + seats_purchased) // (2 * seats_purchased)) / 100 END AS wasted
  FROM amounts),
months AS (SELECT unnest(generate_series(DATE '2026-07-01', DATE '2027-06-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT team_id, month, count(*) AS renewals, sum(monthly_cost * months)::DECIMAL(18,2) AS charged_cost, sum(wasted * months)::DECIMAL(18,2) AS wasted_cost
FROM waste JOIN months ON month >= date_trunc('month', renewal_date) AND date_diff('month', date_trunc('month', renewal_date), month) % months = 0
GROUP BY ALL
