WITH latest AS (
  SELECT * FROM subscription_updates QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
  SELECT subscription_id, team_id, tool_id, monthly_cost, seats_purchased, status FROM latest
  UNION ALL
  SELECT subscription_id, team_id, tool_id, monthly_cost, seats_purchased, status FROM subscriptions
  WHERE subscription_id NOT IN (SELECT subscription_id FROM latest)),
seats AS (SELECT * FROM subscription_seats ANTI JOIN seat_removals USING (subscription_id, user_id)),
emptied AS (SELECT subscription_id FROM subscription_seats EXCEPT SELECT subscription_id FROM seats),
accepted AS (
  SELECT DISTINCT subscription_id, user_id, event_date FROM usage_events
  WHERE event_type IS NOT NULL AND length(event_type) <= 20
    AND subscription_id IN (SELECT subscription_id FROM merged) AND user_id IN (SELECT user_id FROM users)),
recent AS (SELECT DISTINCT subscription_id, user_id, true AS used FROM accepted WHERE event_date >= DATE '2026-05-01'),
candidates AS (
  SELECT subscription_id FROM (SELECT DISTINCT subscription_id, user_id FROM seats) LEFT JOIN recent USING (subscription_id, user_id)
  GROUP BY subscription_id HAVING 2 * count(*) FILTER (used IS NULL) >= count(*)),
final AS (
  SELECT * REPLACE (CASE WHEN subscription_id IN (FROM emptied) THEN 'UNDER_REVIEW'
    WHEN upper(trim(status)) = 'ACTIVE' AND subscription_id IN (FROM candidates) THEN 'UNDER_REVIEW' ELSE status END AS status)
  FROM merged)
SELECT subscription_id, team_id, tool_name, monthly_cost, seats_purchased,
  0::BIGINT AS idle_seat_count, 0::DECIMAL(18,2) AS estimated_wasted_spend
FROM final JOIN tools USING (tool_id) WHERE upper(trim(status)) = 'UNDER_REVIEW'
ORDER BY monthly_cost DESC, subscription_id
