-- Monthly cost of every subscription charged to its holders' teams, in DuckDB SQL.
WITH pairs AS (SELECT DISTINCT subscription_id, user_id FROM subscription_seats),
held AS (SELECT s.subscription_id, coalesce(u.team_id, s.team_id) AS team_id, count(*) AS seats
  FROM pairs p JOIN subscriptions s ON s.subscription_id = p.subscription_id LEFT JOIN users u ON u.user_id = p.user_id
  GROUP BY ALL),
charged AS (SELECT subscription_id, team_id, seats, seats AS w FROM held
  UNION ALL SELECT subscription_id, team_id, 0, 1 FROM subscriptions WHERE subscription_id NOT IN (SELECT subscription_id FROM held)),
shares AS (SELECT c.*, CAST(s.monthly_cost * 100 AS BIGINT) AS cents, sum(w) OVER (PARTITION BY subscription_id) AS n
  FROM charged c JOIN subscriptions s USING (subscription_id)),
cut AS (SELECT *, CAST(sign(cents) AS BIGINT) * CAST((abs(cents) * w) // n AS BIGINT) AS share, (abs(cents) * w) % n AS part FROM shares),
ranked AS (SELECT *, cents - sum(share) OVER (PARTITION BY subscription_id) AS rest,
  row_number() OVER (PARTITION BY subscription_id ORDER BY part DESC, team_id) AS place FROM cut)
SELECT subscription_id, team_id, CAST(seats AS BIGINT) AS seats,
  CAST(CAST(share + CASE WHEN place <= abs(rest) THEN sign(rest) ELSE 0 END AS DECIMAL(16,0)) * 0.01 AS DECIMAL(18,2)) AS charged_cost
FROM ranked
